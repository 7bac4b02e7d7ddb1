"""Grades learnt from ratings, on texts made up for these tests; and word counts for mixing."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from airtraffic.llm.graded_quality import fit_grades, grade
from airtraffic.llm.source_mixing import token_count

WORDS = {0: "rotten awful nasty vile horrid".split(), 1: "click buy cheap offer now".split(), 2: "the study shows careful results about rivers".split()}


@pytest.fixture(scope="module")
def rated(spark):
    """Texts of three grades, mostly with words of their own grade; half of them rated."""
    rng = np.random.default_rng(9)
    rows = []
    for i in range(600):
        own = int(rng.integers(0, 3))
        rows.append((i, " ".join(rng.choice(WORDS[own if rng.random() < 0.85 else int(rng.integers(0, 3))]) for _ in range(30)), own, "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, grade int, p_good string").repartition(3).cache()


def test_held_out_texts_get_their_grades(rated):
    model = fit_grades(rated.drop("grade"), rated.where("doc_id < 300").select("doc_id", "grade"))
    found = grade(rated, model).join(rated.select("doc_id", "grade"), "doc_id").where("doc_id >= 300").collect()
    assert np.mean([round(r.expected_grade) == r.grade for r in found]) > 0.9
    assert np.mean([r.kept == (r.grade == 2) for r in found]) > 0.9


def test_a_grade_that_no_document_has(rated):
    model = fit_grades(rated, rated.where("grade < 2").select("doc_id", "grade"))
    found = grade(rated, model).collect()
    assert len(found) == 600 and all(0 <= r.p_good <= 1 for r in found)
    assert np.mean([r.p_good for r in found]) < 0.2


def test_no_ratings_and_odd_texts(spark, rated):
    model = fit_grades(rated, rated.where(F.lit(False)).select("doc_id", "grade"))
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "x " * 20_000)], "doc_id long, text string")
    found = grade(odd, model).collect()
    assert [(r.p_good, r.kept) for r in found] == [(0.5, True)] * 3
    assert grade(odd.limit(0), model).count() == 0


def test_white_space_around_a_text_is_no_word(spark):
    texts = [None, "", " \n", "\n one two\t", "one\n\ntwo three"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").orderBy("i")
    assert [r[0] for r in rows.select(token_count("text")).collect()] == [1, 1, 1, 2, 3]
