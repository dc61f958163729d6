import hashlib
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerloom.llm import token_shards
from ledgerloom.llm.token_shards import (
    feistel_slots,
    read_sequences,
    shard_name,
    write_token_shards,
)
from ledgerloom.llm.tokenizer import BatchEncoder, Vocabulary
from tests.llm.corpora import (
    create_documents_df,
    documents_from_texts,
    edge_case_documents,
    random_text,
)

TEXT_FRAGMENTS = [
    " ",
    " ",
    " ",
    "the",
    "'s",
    "à",
    "é",
    "7",
    ".",
    "\n",
    " ",
    " ",
    "　",
    "\x85",
    "\x1c",
    "中",
    "😀",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@given(st.integers(1, 3000), st.integers())
def test_slots_are_a_permutation(size, key):
    assert sorted(feistel_slots(np.arange(size), size, key)) == list(range(size))


@given(st.integers(1, 10**12), st.integers(0, 10**12), st.integers(0, 9))
def test_slot_matches_reference_feistel_network(size, index, key):
    def mix64(value):
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
        return value ^ value >> 31

    modulus = next(2**bits for bits in range(1, 33) if 4**bits >= size)
    round_keys = struct.unpack("<6Q", hashlib.shake_128(str(key).encode()).digest(48))
    slot = index % size
    while True:
        left, right = divmod(slot, modulus)
        for round_key in round_keys:
            left, right = right, left ^ mix64(right ^ round_key) % modulus
        if (slot := left * modulus + right) < size:
            break
    assert feistel_slots(np.array([index % size]), size, key) == [slot]


def test_slots_are_uncorrelated_and_deterministic_per_key():
    first, second = (feistel_slots(np.arange(5000), 5000, key) for key in (1, 2))
    assert (
        abs(
            np.corrcoef([np.arange(5000), first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.06
    )
    assert feistel_slots(np.array([77]), 5000, 1) == first[77]


def test_batch_encoding_matches_single_text_encoding(vocabulary):
    reference_encoder = vocabulary.encoding()
    batch_encoder = BatchEncoder(vocabulary)

    @given(
        st.lists(
            st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"])).map("".join),
            min_size=1,
        )
    )
    def assert_encodings_match(texts):
        token_ids, offsets = batch_encoder(pa.array(texts))
        expected = [
            [*reference_encoder.encode_ordinary(text), vocabulary.end_of_text]
            for text in texts
        ]
        assert [
            tokens.tolist() for tokens in np.split(token_ids, offsets[1:-1])
        ] == expected

    assert_encodings_match()


def test_shards_round_trip_texts_and_support_reading_from_any_slot(
    spark, vocabulary, tmp_path
):
    rows = (
        documents_from_texts([random_text(n, n) for n in range(40)])
        + edge_case_documents()
    )
    layout = {"sequence_length": 256, "shard_sequences": 100, "key": 7}
    index = (
        write_token_shards(
            create_documents_df(spark, rows), vocabulary, str(tmp_path / "a"), **layout
        )
        .orderBy("slot")
        .collect()
    )
    sequences = list(read_sequences(str(tmp_path / "a")))
    assert [row.slot for row in index] == list(range(len(sequences)))
    assert feistel_slots(
        np.array([row.sequence for row in index]), len(index), 7
    ).tolist() == list(range(len(index)))
    for row, tokens in zip(index, sequences):
        stored_bytes = (tmp_path / "a" / shard_name(row.shard)).read_bytes()[
            row.byte_offset :
        ][:512]
        assert (
            stored_bytes == tokens.tobytes()
            and hashlib.sha256(stored_bytes).hexdigest() == row.sha256
        )

    unshuffled_index = sorted(index, key=lambda row: row.sequence)
    token_stream = np.concatenate(
        [sequences[row.slot][: row.n_tokens] for row in unshuffled_index]
    )
    *encoded_texts, trailing_tokens = np.split(
        token_stream, np.flatnonzero(token_stream == vocabulary.end_of_text) + 1
    )
    rows.sort(key=lambda row: (row["doc_id"] is None, row["doc_id"]))
    rows.append(rows.pop([row["doc_id"] for row in rows].index(9007)))
    assert vocabulary.encoding().decode_batch(
        [encoded[:-1].tolist() for encoded in encoded_texts]
    ) == [row["text"] or "" for row in rows]
    assert (
        not len(trailing_tokens)
        and unshuffled_index[0].doc_ids[:3] == [-(2**63), 0, 1]
        and unshuffled_index[-1].doc_ids[-1] == 9007
    )
    assert np.array_equal(
        list(read_sequences(str(tmp_path / "a"), first_slot=250)), sequences[250:]
    )

    write_token_shards(
        create_documents_df(spark, rows[::-1]).repartition(5),
        vocabulary,
        str(tmp_path / "b"),
        **layout,
        waves=1,
    )
    assert np.array_equal(list(read_sequences(str(tmp_path / "b"))), sequences)


def test_duplicates_use_separate_sequences_and_resumed_write_is_byte_identical(
    spark, vocabulary, tmp_path, monkeypatch
):
    def write_shards(dir_name, rows):
        return (
            write_token_shards(
                create_documents_df(spark, rows),
                vocabulary,
                str(tmp_path / dir_name),
                256,
                4,
            )
            .orderBy("slot")
            .collect()
        )

    def snapshot_shards(dir_name):
        return {
            file.name: (file.read_bytes(), file.stat().st_mtime_ns)
            for file in (tmp_path / dir_name).glob("shard-*")
        }

    rows = documents_from_texts([random_text(n, 20) for n in range(60)])
    rows += rows[::2]
    index = write_shards("whole", rows)
    assert all(len(set(row.doc_ids)) == len(row.doc_ids) for row in index)

    allowed_writes = iter([token_shards.lean_writes])
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            token_shards, "lean_writes", lambda session: next(allowed_writes)(session)
        )
        write_shards("stopped", rows)
    first_wave_shards = snapshot_shards("stopped")
    with pytest.raises(FileExistsError, match="other rows"):
        write_shards("stopped", [row | {"doc_id": -row["doc_id"]} for row in rows])
    assert write_shards("stopped", rows) == index
    assert (
        first_wave_shards
        and first_wave_shards.items() < snapshot_shards("stopped").items()
    )
    assert {
        name: content for name, (content, _) in snapshot_shards("stopped").items()
    } == {name: content for name, (content, _) in snapshot_shards("whole").items()}


def test_empty_input_writes_no_shards_and_existing_output_is_not_overwritten(
    spark, vocabulary, tmp_path
):
    assert write_token_shards(
        create_documents_df(spark, []), vocabulary, str(tmp_path)
    ).isEmpty()
    assert not list(read_sequences(str(tmp_path)))
    with pytest.raises(FileExistsError):
        write_token_shards(create_documents_df(spark, []), vocabulary, str(tmp_path))
