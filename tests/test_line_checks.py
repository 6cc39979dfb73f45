from pyspark.sql import functions as F

from seasonscope.sources import season_files as sf

# Made up for the test: one good line, and the same line with one field changed.
GOOD = "1,Ann B.,PG,24,ABC,64,,6.1,0.8,1.7,.471,,,,0.7,1.4,.500,.500,0.3,0.4,.750,,,0.9,0.8,,,5.,0.8,2.0".split(",")
CHANGED = [(0, "x"), (3, "24.5"), (3, "-4"), (5, "1234567890"), (7, "."), (7, "1e3"), (28, "NaN"), (29, "2.0 "), (29, "2,0")]


def test_one_match_tells_good_lines_from_bad_ones(spark):
    lines = [",".join([*GOOD[:i], value, *GOOD[i + 1:]]) for i, value in [(0, "1"), *CHANGED]]
    tagged = spark.createDataFrame([("ABC", 2000, "f", i, line) for i, line in enumerate(lines)],
                                   "league string, year int, file_name string, line_no int, line string")
    found = {r.line_no: (r.good, r.reason, r.field) for r in
             sf.classify_lines(tagged).withColumn("good", F.col("line").rlike(sf.WELL_FORMED)).collect()}
    assert found == {0: (True, None, None), len(CHANGED): (False, "field_count", None)} | {
        n: (False, "bad_number", i + 1) for n, (i, _) in enumerate(CHANGED[:-1], 1)}
