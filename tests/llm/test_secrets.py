"""Secret spans. All credentials here are made up for the tests."""

from __future__ import annotations

import random
import string

from pyspark.sql import functions as F

from slatrack.llm import secrets
from slatrack.llm.secrets import RandomnessModel, SecretParams

NOTHING_RANDOM = RandomnessModel({}, SecretParams())


def found(text):
    return [(secrets.KINDS[k], text[a:b]) for a, k, b in secrets.spans(text, NOTHING_RANDOM)]


def test_fixed_patterns():
    assert found('Say PASSWORD = "abcd1234", ok') == [("assign", 'PASSWORD = "abcd1234')]
    assert found("token: short") == []
    assert found('password = token="abcdefgh"') == []  # the first match takes the second's start
    assert found("apikey:12345678 api_key='a.b-c/d+e=_'") == [
        ("assign", "apikey:12345678"), ("assign", "api_key='a.b-c/d+e=_")]
    assert found("AKIAABCDEFGHIJKL AKIASHORT") == [("access", "AKIAABCDEFGHIJKL")]
    assert found("é " + "0f" * 16 + "g" + "0f" * 15) == [("hex", "0f" * 16)]
    assert found("secret=" + "ab" * 20) == [("assign", "secret=" + "ab" * 20), ("hex", "ab" * 20)]
    assert found("\u017fecret=12345678") == []  # only A-Z counts as upper case
    assert found("") == found("no secrets here") == []


def documents(spark, extra):
    """Made-up wording, and some strings that stand on their own."""
    rng = random.Random(4)
    common = ["the", "and", "report", "letter", "eastern", "between", "water", "remember", "ten", "stone", "teller"]
    rows = [(i, " ".join(rng.choices(common, k=200))) for i in range(60)]
    rows += [(100 + i, f"see {''.join(rng.choices(string.ascii_letters + string.digits, k=48))} for it") for i in range(20)]
    return spark.createDataFrame([*rows, *extra], "doc_id long, text string").repartition(3)


def test_random_strings_are_found_and_ordinary_ones_left(spark):
    docs = documents(spark, [(200, "a lettertenstoneremembereasternbetweenthetellerandwater b"), (201, None), (202, "")])
    model = secrets.fit_randomness(docs)
    kinds = {r["doc_id"]: [s["kind"] for s in r["secrets"]] for r in secrets.find_secrets(docs, model).collect()}
    assert sum(kinds[100 + i] == ["random"] for i in range(20)) >= 18
    assert not any(kinds[i] for i in [*range(60), 200, 201, 202])


def test_a_common_opening_does_not_set_the_limits(spark):
    rng = random.Random(5)
    opening = " ".join("".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(40))
    docs = documents(spark, []).withColumn("text", F.when(F.col("doc_id") < 100, F.concat(
        F.lit(opening + " "), F.repeat(F.concat("text", F.lit(" ")), 10))).otherwise(F.col("text")))
    model = secrets.fit_randomness(docs)
    kinds = {r["doc_id"]: [s["kind"] for s in r["secrets"]] for r in secrets.find_secrets(docs, model).collect()}
    assert sum(kinds[100 + i] == ["random"] for i in range(20)) >= 18


def test_strings_joined_to_a_fixed_match_are_found(spark):
    rng = random.Random(6)
    key = "".join(rng.choices(string.ascii_letters + string.digits, k=40))
    access, digits = "AKIA" + "".join(rng.choices(string.ascii_uppercase, k=16)), "0f" * 16
    texts = [f"{access}/{key}", f"see {key}-{digits}_{key} now", f"{digits}/{access}-{digits}", f"{key}_password=abcdefgh"]
    docs = documents(spark, [(400 + i, t) for i, t in enumerate(texts)])
    model = secrets.fit_randomness(docs)
    clean = {r["doc_id"]: r["text"] for r in secrets.redact(docs, model).where("doc_id >= 400").collect()}
    assert not any(s in t for s in (key, access, digits) for t in clean.values())
    assert [(secrets.KINDS[k], texts[0][a:b]) for a, k, b in secrets.spans(texts[0], model)] == [
        ("access", access), ("random", "/" + key)]


def test_redaction_keeps_everything_else(spark):
    docs = documents(spark, [(300, "x password=abcdefgh y " + "0f" * 20 + " z"), (301, None), (302, "secret=" + "ab" * 20)])
    clean = {r["doc_id"]: r["text"] for r in secrets.redact(docs, NOTHING_RANDOM).collect()}
    assert clean[300] == "x [secret] y [secret] z"
    assert clean[301] is None
    assert clean[302] == "[secret]"
    assert all(clean[r["doc_id"]] == r["text"] for r in docs.where("doc_id < 300").collect())


def test_without_texts_nothing_is_random(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    model = secrets.fit_randomness(docs)
    assert model.limits == {}
    assert secrets.find_secrets(docs, model).collect() == []
