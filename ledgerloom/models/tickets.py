"""Text models that predict ticket categories and feedback ratings."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import HashingTF, NGram, SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    row_number,
    struct,
    when,
)

from ledgerloom.functions.text import normalize_category
from ledgerloom.models.training import Learner, bounded_regression, add_predictions
from ledgerloom.operators.joins import lookup_join, union_tables
from ledgerloom.policy import RATING_RANGE
from ledgerloom.sources.bank import Source, open_bank
from ledgerloom.sources.counts import RowCounter
from ledgerloom.sources.scratch import materialize

# Hold out the most recent tickets for testing, since the models will be used on future tickets.
TEST_FROM = date(2025, 3, 20)

_WORDS = (
    r"regexp_extract_all(lower(upper(coalesce(text, ''))), r'[\p{L}\p{N}]+|[,.;?]', 0)"
)

# Weight of a category's term frequencies relative to the corpus-wide frequencies used for smoothing.
_OWN_WEIGHT = 9

# Initial number of candidate categories per term, and its growth factor for tickets that remain unresolved.
_FIRST_DEPTH = 16
_DEPTH_GROWTH = 8


def _is_held_out(test_from: date) -> Column:
    return coalesce(col("created_date") >= test_from, lit(True)).alias("held_out")


def _word_feature_stages(width: int) -> list:
    """Build stages that hash all of ``text`` into case-insensitive, binary unigram and bigram features."""
    return [
        SQLTransformer(statement=f"SELECT *, {_WORDS} AS words FROM __THIS__"),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(
            statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"
        ),
        HashingTF(
            numFeatures=width, binary=True, inputCol="terms", outputCol="features"
        ),
    ]


def _extract_terms(tickets: DataFrame, *columns: str) -> DataFrame:
    """Explode each ticket into its distinct unigrams and bigrams, plus an empty term common to all tickets."""
    bigrams_expr = "transform(words, (word, at) -> word || ' ' || get(words, at + 1))"
    terms_expr = f"explode(array_distinct(array_compact(concat(array(''), words, {bigrams_expr})))) AS term"
    return tickets.selectExpr(*columns, f"{_WORDS} AS words").selectExpr(
        *columns, terms_expr
    )


def _most_frequent_label(training: DataFrame) -> str:
    return (
        training.groupBy("label").count().orderBy(desc("count"), "label").first().label
    )


@dataclass(frozen=True)
class TicketRouter:
    """Naive Bayes classifier stored as a table with a ``weight`` per observed ``term`` and ``category`` pair.

    Categories are free text, so their cardinality grows with the number of tickets. The model covers all of
    them and is never collected to the driver. Term frequencies are smoothed towards the corpus frequency, so
    an unseen term contributes equally to every category and needs no row. The weight of the
    empty term is the category's prior. All weights are non-negative.
    """

    weights: DataFrame

    @classmethod
    def fit(cls, training: DataFrame) -> TicketRouter:
        counts = materialize(
            _extract_terms(training, "label")
            .groupBy("term", col("label").alias("category"))
            .count()
        )
        category_totals = counts.groupBy("category").agg(
            F.sum("count").alias("in_category")
        )
        term_frequencies = counts.groupBy("term").agg(
            (F.sum("count") / counts.agg(F.sum("count")).first()[0]).alias("overall")
        )
        weight = expr(
            f"if(term = '', ln(count), log1p({_OWN_WEIGHT} * count / in_category / overall)) AS weight"
        )
        term_stats = lookup_join(
            lookup_join(counts, category_totals, "category"), term_frequencies, "term"
        )
        return cls(materialize(term_stats.select("term", "category", weight)))

    @classmethod
    def load(cls, path: str) -> TicketRouter:
        return cls(SparkSession.active().read.parquet(path))

    def save(self, path: str) -> None:
        self.weights.write.parquet(path)

    def transform(self, tickets: DataFrame) -> DataFrame:
        """Add ``prediction``, the most likely category, breaking ties by category name.

        A common word has a weight for every category, so joining tickets to all their term weights would fan out.
        Instead, the threshold algorithm (Fagin, Lotem and Naor 2003) scores only the top-ranked categories for
        each of a ticket's terms, and searches deeper only if the sum of the next-ranked weights could beat them.
        """
        terms = _extract_terms(tickets, "ticket_id")
        depth = _FIRST_DEPTH
        resolved_dfs = []
        while True:
            unresolved_counter = RowCounter(
                self._best_of_leaders(terms, depth), col("in_doubt")
            )
            predictions = materialize(unresolved_counter.rows)
            resolved_dfs.append(predictions.filter("NOT in_doubt").drop("in_doubt"))
            if not unresolved_counter.count():
                return tickets.join(union_tables(resolved_dfs), "ticket_id")
            terms = terms.join(predictions.filter("in_doubt"), "ticket_id", "left_semi")
            depth = depth * _DEPTH_GROWTH

    def _best_of_leaders(self, terms: DataFrame, depth: int) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("term").orderBy(desc("weight"), "category")
        )
        ranked = self.weights.withColumn("rank", rank).filter(col("rank") <= depth + 1)
        top_categories = ranked.groupBy("term").agg(
            expr(f"collect_list(category) FILTER (WHERE rank <= {depth}) AS leaders"),
            expr(
                f"max(struct(weight, category)) FILTER (WHERE rank > {depth}) AS next"
            ),
        )
        terms = materialize(lookup_join(terms, top_categories, "term", "inner"))
        # An unscored category can only reach this cost by tying with every ``next``, so it sorts after them by name.
        lower_bound = struct(
            F.round(-F.sum("next.weight"), 9).alias("cost"),
            F.max("next.category").alias("category"),
        )
        candidates = terms.select(
            "ticket_id", explode("leaders").alias("category")
        ).distinct()
        costs = self._costs(
            candidates.join(terms.select("ticket_id", "term"), "ticket_id")
        )
        best = costs.groupBy("ticket_id").agg(
            F.min(struct("cost", "category")).alias("best")
        )
        return best.join(
            terms.groupBy("ticket_id").agg(lower_bound.alias("bound")), "ticket_id"
        ).selectExpr(
            "ticket_id",
            "best.category AS prediction",
            "bound.cost IS NOT NULL AND bound < best AS in_doubt",
        )

    def _costs(self, candidate_terms: DataFrame) -> DataFrame:
        weighted_terms = lookup_join(
            candidate_terms, self.weights, ["term", "category"], "inner"
        )
        return weighted_terms.groupBy("ticket_id", "category").agg(
            F.round(-F.sum("weight"), 9).alias("cost")
        )


def _routing_accuracy(training: DataFrame, tested: DataFrame) -> dict:
    majority_label = _most_frequent_label(training)
    metrics = tested.agg(
        count("*").alias("held_out_rows"),
        avg((col("label") == col("prediction")).cast("int")).alias("accuracy"),
        avg((col("label") == majority_label).cast("int")).alias("baseline_accuracy"),
    )
    return metrics.first().asDict()


ROUTER = Learner(
    "ticket_category", TicketRouter.fit, _routing_accuracy, TicketRouter.load
)
RATER = bounded_regression(
    "feedback_rating", lambda: _word_feature_stages(1 << 10), RATING_RANGE
)


def ticket_category_model(
    spark: SparkSession,
    source: Source,
    test_from: date = TEST_FROM,
    retrain: bool = False,
) -> DataFrame:
    """Return each ticket's actual category and the category predicted from its description alone."""
    bank = open_bank(spark, source)
    examples = bank["service_tickets"].select(
        "ticket_id",
        _is_held_out(test_from),
        normalize_category("issue_category").alias("label"),
        col("description").alias("text"),
    )
    return add_predictions(bank, ROUTER, examples, retrain).selectExpr(
        "ticket_id", "held_out", "label AS category", "prediction AS predicted_category"
    )


def feedback_rating_model(
    spark: SparkSession,
    source: Source,
    test_from: date = TEST_FROM,
    retrain: bool = False,
) -> DataFrame:
    """Return actual and predicted ratings for feedback with comments, predicting from the comments alone."""
    bank = open_bank(spark, source)
    rating = col("feedback.rating")
    examples = bank.with_nested("feedback").select(
        "ticket_id",
        _is_held_out(test_from),
        when(rating.between(*RATING_RANGE), rating).cast("double").alias("label"),
        col("feedback.comments").alias("text"),
    )
    return add_predictions(
        bank, RATER, examples.filter("text IS NOT NULL"), retrain
    ).selectExpr(
        "ticket_id",
        "held_out",
        "int(label) AS rating",
        "prediction AS predicted_rating",
    )
