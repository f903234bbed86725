"""Payment times in every layout, and texts that only look like one."""

from datetime import datetime

from pyspark.sql import functions as F

from tillroll.sources.paid_at import parse_paid_at

# Made up for the test; the last ones are wrong on purpose.
TIMES = {
    "2023-04-05 06:07:08": datetime(2023, 4, 5, 6, 7, 8), "2023-04-05T06:07:08": datetime(2023, 4, 5, 6, 7, 8),
    "04/05/2023 06:07": datetime(2023, 4, 5, 6, 7), "2024-02-29": datetime(2024, 2, 29), "02/29/2024 23:59": datetime(2024, 2, 29, 23, 59),
    **dict.fromkeys(["2023-02-29", "2023-13-01 00:00:00", "2023-01-01 24:00:00", "2023-01-01 23:59:60", "02/30/2023 10:00", "0000-01-01", "12/31/0000 10:00",
                     "2023-1-1", " 2023-01-01", "2023-01-01\n", "2023-01-01 10:00:00Z", "01/01/2023", "2023-01-01 10:00", "", "pending"]),
}


def test_times_are_parsed_by_one_cast(spark):
    parsed = parse_paid_at(F.col("text"))
    rows = spark.createDataFrame([(t,) for t in TIMES], "text string").select("text", F.date_format(parsed, "yyyy-MM-dd HH:mm:ss").alias("paid_at")).collect()
    assert dict(map(tuple, rows)) == {t: at and str(at) for t, at in TIMES.items()}
    # Every result parses all lines, so each further conversion costs all of them time.
    assert str(parsed).upper().count("TIMESTAMP") == 1
