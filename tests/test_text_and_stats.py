"""Hand-made cases for tokenising, stop words, statistics, splits and the CSV parser."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from textlab.functions.numeric import percent_rint2
from textlab.functions.text import analyzer_words, normalise_whitespace, whitespace_tokens
from textlab.operators import features as FE
from textlab.operators import posts as P
from textlab.operators import profile, splits
from textlab.operators import tokens as T
from textlab.sources.csv_exports import split_records


@pytest.mark.parametrize("text, expected", [
    ("A  b\tC ", ["a", "", "b", "c"]),
    (" a", ["", "a"]),
    ("", [""]),
    ("  ", []),
    (None, []),
    ("x　y z", ["x　y z"]),
    ("a\x0bb\x0cc\rd\ne", ["a", "b", "c", "d", "e"]),
    ("Bus-Lane!", ["bus-lane!"]),
    ("ΟΔΟΣ ΣΟΦΟΣ", ["οδος", "σοφος"]),
    ("İSTANBUL", ["i̇stanbul"]),
    ("한글\u1100\u1161 NFD", ["한글\u1100\u1161", "nfd"]),
])
def test_whitespace_tokens(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(whitespace_tokens(F.col("t")).alias("x")).first().x == expected


def test_analyzer_words(spark):
    df = spark.createDataFrame([("A bb c_d 3.14 x² 국민 가",), ("the.",)], "t string")
    got = [r.x for r in df.select(analyzer_words(F.col("t")).alias("x")).collect()]
    assert got == [["bb", "c_d", "14", "x²", "국민"], ["the"]]


def test_normalise_whitespace(spark):
    df = spark.createDataFrame([(" a \t　b  c  ",), ("   ",)], "t string")
    assert [r.x for r in df.select(normalise_whitespace(F.col("t")).alias("x")).collect()] == ["a b c", ""]


def korean_table(spark):
    # Made-up petitions for the test, covering the band edges, repeats and stop words.
    rows = [(1, 100, "도배 글"), (2, 101, "학교 급식 개선 합니다."), (3, 300, "학교 급식 급식 및 안전"),
            (4, 500, "THE  Bus-Lane 안전 the."), (5, 200000, "국민연금 개선 요구 가나다라마바사아자차카"),
            (6, 200001, "답변 대기"), (7, None, "투표 없음"), (8, 199, "그리고 및")]
    return spark.createDataFrame(rows, "article_id long, votes long, title string")


def korean_stops(spark):
    rows = [(1, "korean", "합니다"), (2, "korean", "및"), (3, "korean", "그리고"), (4, "korean", ""),
            (5, "english", "The"), (6, "block", "국민"), (7, "block", "요")]
    return spark.createDataFrame(rows, "term_id long, list_name string, term string")


def test_band_label_and_stopwords(spark):
    kept = P.band_filter(korean_table(spark))
    assert sorted(r.article_id for r in kept.collect()) == [2, 3, 4, 5, 8]
    labelled = P.above_mean_label(kept).collect()
    assert {r.article_id for r in labelled if r.label == 1} == {5}
    assert labelled[0].mean_votes == pytest.approx(40220.0)
    toks = T.remove_stopwords(T.tokenize(kept), T.stop_set(korean_stops(spark)))
    by_doc = {}
    for r in toks.orderBy("article_id", "pos").collect():
        by_doc.setdefault(r.article_id, []).append(r.token)
    assert by_doc == {2: ["학교", "급식", "개선"], 3: ["학교", "급식", "급식", "안전"],
                      4: ["bus-lane", "안전", "the."], 5: ["국민연금", "개선", "요구", "가나다라마바사아자차카"]}
    cleaned = {r.article_id: r.clean_title for r in T.join_tokens(kept, toks).collect()}
    assert cleaned[8] == "" and cleaned[4] == "bus-lane 안전 the."
    cloud = T.cloud_tokens(toks, T.block_fragments(korean_stops(spark)))
    assert [r.token for r in cloud.filter("article_id = 5").collect()] == ["개선"]


def test_tfidf_on_korean_table(spark):
    kept = P.band_filter(korean_table(spark))
    toks = T.remove_stopwords(T.tokenize(kept), T.stop_set(korean_stops(spark)))
    docs = T.join_tokens(kept, toks)
    vocab = FE.fit_vocabulary(FE.ngrams(docs))
    assert [r.term for r in vocab.orderBy("term_index").collect()] == ["개선", "급식", "안전", "학교", "학교 급식"]
    listed = FE.list_vocabulary(vocab, 2).collect()
    assert [(r.vocabulary_size, r.term) for r in listed] == [(5, "개선"), (5, "급식")]
    idf = FE.fit_idf(vocab, 5)
    assert all(r.idf == pytest.approx(math.log(5 / 2) + 1) for r in idf.collect())
    w = FE.tfidf(FE.count_terms(FE.ngrams(docs), vocab), idf).collect()
    got = {(r.article_id, r.term_index): r.weight for r in w}
    assert got[(2, 0)] == pytest.approx(0.5) and got[(3, 1)] == pytest.approx(0.7559, abs=1e-4)
    assert got[(4, 2)] == pytest.approx(1.0) and not any(k[0] == 8 for k in got)
    terms, idfs = FE.vocabulary_terms(idf)
    vecs = {r.article_id: r.features for r in FE.tfidf_vectors(docs, terms, idfs).collect()}
    assert vecs[8].numNonzeros() == 0
    for (doc, term), weight in got.items():
        assert vecs[doc][term] == pytest.approx(weight)


def test_idf_formula(spark):
    vocab = spark.createDataFrame([(0, "a", 2), (1, "b", 3)], "term_index int, term string, df long")
    got = {r.term: r.idf for r in FE.fit_idf(vocab, 3).collect()}
    assert got["a"] == pytest.approx(1.405465, abs=1e-6) and got["b"] == pytest.approx(1.0)


def test_summary_stats_quartiles(spark):
    df = spark.createDataFrame([("g", v) for v in [1, 2, 3, 4]], "g string, value long")
    r = profile.summary_stats(df, ["g"], "value").first()
    assert (r.q1, r.median, r.q3) == (1, 2, 3)
    assert r.stddev == pytest.approx(1.290994, abs=1e-6)
    approx = profile.summary_stats(df, ["g"], "value", exact=False).first()
    assert (approx.q1, approx.median, approx.q3, approx.n) == (1, 2, 3, 4)


def test_quartiles_with_a_hot_value(spark):
    values = [0] * 500 + list(range(1, 301))
    df = spark.createDataFrame([("g", v) for v in values], "g string, value long")
    r = profile.summary_stats(df, ["g"], "value").first()
    s = sorted(values)
    n = len(s)
    assert (r.q1, r.median, r.q3) == tuple(s[math.ceil(p * n) - 1] for p in (0.25, 0.5, 0.75))


def test_histogram_edges(spark):
    df = spark.createDataFrame([(v,) for v in [0, 5, 10]], "v long")
    rows = {r.bin: r.n for r in profile.histogram(df, "v").collect()}
    assert rows[9] == 1 and rows[0] == 1 and sum(rows.values()) == 3 and len(rows) == 10
    same = spark.createDataFrame([(7,), (7,)], "v long")
    rows = profile.histogram(same, "v").collect()
    assert len(rows) == 10 and {r.bin: r.n for r in rows}[5] == 2
    assert profile.histogram(same.filter("v > 100"), "v").count() == 0


def test_ordered_split_cut(spark):
    df = spark.range(1, 91).withColumnRenamed("id", "article_id")
    s = splits.ordered_split(df).collect()
    train = sorted(r.article_id for r in s if r.split == "train")
    assert train == list(range(1, 63))


def test_kfold_sizes_and_repeatability(spark):
    df = spark.range(0, 103).withColumnRenamed("id", "article_id")
    a = {r.article_id: r.fold for r in splits.kfold_assign(df).collect()}
    b = {r.article_id: r.fold for r in splits.kfold_assign(df.repartition(7)).collect()}
    assert a == b
    sizes = [sum(1 for f in a.values() if f == k) for k in range(5)]
    assert sizes == [21, 21, 21, 20, 20]
    assert [a[i] for i in range(10)] != [i % 5 for i in range(10)]


def test_rint_percentage(spark):
    df = spark.createDataFrame([(0.010155,), (0.5,)], "x double")
    got = [r.p for r in df.select(percent_rint2(F.col("x")).alias("p")).collect()]
    assert got == [round(x * 10000) / 100 for x in (0.010155, 0.5)]
    assert spark.range(1).select(percent_rint2(F.lit(0.010150000000000001)).alias("p")).first().p == 1.02


def test_split_records_quotes_and_endings():
    body = '﻿id,votes,title\r\n1,150,"x ""q"" y"\r\n2,200,"line one\nline, two"\n3,"1,234",t\n'
    recs = list(split_records(body))
    assert recs[0] == (["id", "votes", "title"], True)
    assert recs[1] == (["1", "150", 'x "q" y'], True)
    assert recs[2] == (["2", "200", "line one\nline, two"], True)
    assert recs[3] == (["3", "1,234", "t"], True)
    assert len(recs) == 4


def test_split_records_unterminated_and_stray_quotes():
    recs = list(split_records('a,b\n1,ab"c\n2,"open\nstill open'))
    assert recs[1] == (["1", 'ab"c'], True)
    assert recs[2] == (["2", "open\nstill open"], False)
    assert list(split_records("a,b\n1,2"))[1] == (["1", "2"], True)
