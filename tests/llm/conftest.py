from hypothesis import settings

# Disable deadlines: a busy Spark session running alongside the tests can stall any example, even a correct one.
settings.register_profile("beside_spark", deadline=None, database=None)
settings.load_profile("beside_spark")
