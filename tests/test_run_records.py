"""The small tables that a whole run writes about itself, and the full search ranking."""
from tillroll.plans import jobs


def test_every_phrase_is_ranked_by_count_then_phrase(spark, sf001):
    terms = spark.read.parquet(f"{sf001}/search_terms.parquet").toPandas().dropna(subset=["search_phrase"])
    counts = terms.groupby("search_phrase")["search_count"].sum()
    expected = sorted(counts.items(), key=lambda item: (-item[1], item[0]))
    got = jobs.ranked_searches(spark, sf001).orderBy("rank").collect()
    assert [(r["search_phrase"], r["search_count"]) for r in got] == expected
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))


def test_split_sizes(spark, sf001):
    split = jobs.forecast_split(spark, sf001).toPandas()
    got = jobs.forecast_split_sizes(spark, sf001).first()
    assert (got["train_days"], got["test_days"]) == (split["is_train"].sum(), (~split["is_train"]).sum())
