"""Properties: the vocabulary ignores test text, and results do not depend on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck
from tests.test_oracles import job
from textlab.operators import features as FE
from textlab.operators import splits
from textlab.plans.oracles import ORACLES


def test_vocabulary_ignores_test_titles(spark):
    # Made-up cleaned titles for the test; the last 30% of ids form the test split.
    rows = [(i, " ".join(f"w{(i * 7 + k) % 11}" for k in range(3))) for i in range(40)]
    docs = splits.ordered_split(spark.createDataFrame(rows, "article_id long, clean_title string"))
    changed = docs.withColumn("clean_title", F.when(F.col("split") == "test", F.lit("zz yy zz yy"))
                              .otherwise(F.col("clean_title")))

    def vocab(d):
        return sorted(map(tuple, FE.fit_vocabulary(FE.ngrams(d.filter("split = 'train'"))).collect()))
    assert vocab(docs) == vocab(changed) and vocab(docs)


@pytest.mark.parametrize("partitions", [1, 13])
@pytest.mark.parametrize("name", ["title_word_cloud", "tfidf_weights", "vote_tally_from_events",
                                  "training_term_totals", "ordered_train_test_split"])
def test_results_survive_repartitioning(spark, name, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = job(name)(spark, data_dir("sf0.01")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(got, duck("sf0.01").execute(ORACLES[name]).fetchall(), name)
