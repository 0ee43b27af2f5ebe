"""The operators over small tables with nulls, repeats and clashing column names."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from salarium.llm import quality
from salarium.llm.components import connected_components
from salarium.llm.fingerprints import fingerprint, likeness
from salarium.llm.language import fit_languages, language_of
from salarium.llm.mixing import mix_documents, permutation_key, plan_mix, source_targets, with_shards, word_count
from salarium.llm.near_duplicates import near_duplicate_classes
from salarium.llm.ordering import running_total
from salarium.llm.packing import pack_documents
from salarium.llm.preferences import format_preferences
from salarium.llm.quality import fit_quality, quality_score
from salarium.llm.search import build_index, search
from salarium.llm.storage import stored
from salarium.llm.secrets import redact_secrets, secret_spans
from salarium.llm.token_files import read_token_files, write_token_files
from salarium.llm.tokens import vocabulary_path


def test_text_columns_on_odd_rows(odd_documents, no_documents):
    for documents in (odd_documents, no_documents):
        rows = documents.select(
            "text", fingerprint("text").alias("f"), secret_spans("text").alias("s"), redact_secrets("text").alias("r")
        ).withColumn("same", likeness("f", "f")).collect()
        assert len(rows) == documents.count()
        assert all(row["same"] == 1 and not row["s"] and row["r"] == row["text"] for row in rows)


def test_running_total_matches_a_plain_sum(spark):
    rows = spark.range(9000).select("id", F.when(F.col("id") % 3 > 0, "hot").alias("g"), F.xxhash64("id").alias("key"))
    got = running_total(rows, ["g"], "key", "id", "before", []).collect()
    sums = Counter()
    for row in sorted(got, key=lambda row: row["key"]):
        assert row["before"] == sums[row["g"]]
        sums[row["g"]] += row["id"]
    assert len(got) == 9000


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert all(found[i] == 0 for i in range(21)) and all(found[i] == 100 for i in range(100, 130))


def test_near_duplicates_on_odd_rows(spark, odd_documents, no_documents):
    found = near_duplicate_classes(odd_documents).collect()
    classes = {row["doc_id"]: row["class_id"] for row in found}
    assert len(found) == 10 and classes[2] == classes[3] == classes[4] == 2 and classes[1] == 1 and classes[7] == 7
    assert near_duplicate_classes(no_documents).count() == 0


def test_near_duplicates_link_edited_copies(spark):
    words = [f"w{i * i % 1009}" for i in range(300)]
    copies = [(i, " ".join(words[: 10 * i] + [f"edit{i}"] + words[10 * i + 1 :])) for i in range(20)]
    other = [(100 + i, " ".join(f"v{i}x{j}" for j in range(50))) for i in range(5)]
    found = near_duplicate_classes(spark.createDataFrame(copies + other, "doc_id long, text string"))
    classes = {row["doc_id"]: row["class_id"] for row in found.collect()}
    assert {classes[i] for i in range(20)} == {0} and all(classes[i] == i for i in range(100, 105))


def test_targets_share_the_excess():
    sizes = {"a": 100, "b": 100, "c": 1000, None: 100}
    targets = source_targets(sizes)
    assert targets["a"] == 200 and math.isclose(sum(targets.values()), 1.5 * 1300)
    assert all(targets[name] <= 2 * size for name, size in sizes.items())


def test_mix_on_odd_rows(odd_documents, no_documents):
    for documents in (odd_documents, no_documents):
        sized = documents.select("source", word_count("text").alias("size"), permutation_key().alias("key"))
        plan = plan_mix(sized)
        copies = with_shards(sized, plan).collect()
        assert len(copies) == documents.count() and all(len(row["shards"]) <= 2 for row in copies)
        mixed = mix_documents(documents, plan)
        assert mixed.columns == documents.columns and mixed.count() == sum(len(row["shards"]) for row in copies)


def test_every_shard_draws_a_fair_share_of_each_source(spark):
    rows = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.least(F.col("id") % 10, F.lit(2))).alias("source"), F.lit("two words").alias("text")
    )
    sized = rows.select("source", word_count("text").alias("size"), permutation_key().alias("key"))
    plan = plan_mix(sized)
    dealt = with_shards(sized, plan).select("source", "size", "target", F.explode_outer("shards").alias("shard"))
    shares = dealt.where("shard is not null").groupBy("source", "shard").agg(F.sum("size").alias("words"), F.max("target").alias("target")).collect()
    for source in ("s0", "s1", "s2"):
        words = [row["words"] for row in shares if row["source"] == source]
        target = next(row["target"] for row in shares if row["source"] == source)
        assert len(words) == plan.shards and abs(sum(words) - target) <= 2
    per_shard = Counter()
    for row in shares:
        per_shard[row["shard"]] += row["words"]
    assert max(per_shard.values()) < 1.25 * min(per_shard.values())


def test_packing_on_odd_rows(odd_documents, no_documents):
    rows = sorted(pack_documents(odd_documents).collect(), key=lambda row: (row["sequence_id"], row["offset"]))
    ends = Counter()
    for row in rows:
        assert row["offset"] == ends[row["sequence_id"]]
        ends[row["sequence_id"]] += row["length"]
    assert max(ends.values()) <= 4096 and sum(row["length"] for row in rows if row["doc_id"] == 7) == 40_001
    assert pack_documents(no_documents).count() == 0


def test_token_files_round_trip(spark, odd_documents, no_documents, tmp_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary_path())
    write_token_files(odd_documents, f"{tmp_dir}/odd", vocabulary_path(), end=2)
    texts = {row["doc_id"]: row["text"] or "" for row in odd_documents.collect()}
    start = 0
    for row in sorted(read_token_files(spark, f"{tmp_dir}/odd").collect(), key=lambda row: row["start"]):
        expected = tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids + [2]
        assert np.frombuffer(row["ids"], "<u4").tolist() == expected and row["start"] == start
        start += row["n_tokens"]
    write_token_files(no_documents, f"{tmp_dir}/none", vocabulary_path(), end=2)
    assert read_token_files(spark, f"{tmp_dir}/none").count() == 0


def test_models_on_odd_rows(spark, odd_documents, no_documents):
    languages = fit_languages(odd_documents)
    found = {r["doc_id"]: r["l"]["lang_pred"] for r in odd_documents.select("doc_id", language_of(languages, "text").alias("l")).collect()}
    assert found[2] == found[3] == found[5] == "und" and found[7] == "de"
    labels = spark.createDataFrame([(1, 1), (6, 1), (5, 0), (None, 0)], "doc_id long, quality int")
    scores = odd_documents.select("doc_id", quality_score(fit_quality(odd_documents, labels), "text").alias("s")).collect()
    assert len(scores) == 10 and all(0 <= row["s"] <= 1 for row in scores)
    with pytest.raises(ValueError):
        fit_languages(no_documents)
    with pytest.raises(ValueError):
        fit_quality(no_documents, labels.where("quality = 1"))


def test_all_labels_count_for_the_quality_threshold(spark, monkeypatch):
    monkeypatch.setattr(quality, "TRAINING_DOCUMENTS", 20)
    draw = np.random.default_rng(6)
    texts = [" ".join(f"w{w}" for w in draw.integers(0, 5 + at, 40)) + "!" * int(draw.integers(0, 9)) for at in range(300)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = fit_quality(documents, documents.selectExpr("doc_id", "int(doc_id >= 100) as quality"))
    assert (model.strengths(texts) < model.threshold).sum() == 100


def test_search_equals_scoring_every_document(spark, odd_documents, no_documents):
    draw = np.random.default_rng(4)
    texts = {i: " ".join(f"t{w}" for w in draw.zipf(1.4, draw.integers(1, 80)) % 300) for i in range(700)}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    queries = documents.where("doc_id % 100 = 0").withColumnRenamed("doc_id", "query_id")
    words = {i: Counter(text.split()) for i, text in texts.items()}
    df = Counter(word for own in words.values() for word in own)
    mean = sum(sum(own.values()) for own in words.values()) / len(words)
    found = search(build_index(documents), queries).toPandas()
    for query in range(0, 700, 100):
        scores = {}
        for i, own in words.items():
            norm = 1.2 * (0.25 + 0.75 * sum(own.values()) / mean)
            scores[i] = sum(math.log1p((700 - df[w] + 0.5) / (df[w] + 0.5)) * own[w] * 2.2 / (own[w] + norm) for w in words[query] if w in own)
        best = sorted(scores.values(), reverse=True)[:10]
        assert np.allclose(found[found.query_id == query].sort_values("place").score, best)
    odd = odd_documents.withColumnRenamed("doc_id", "query_id")
    assert search(build_index(odd_documents), odd).where("query_id = 6 and place = 1").first()["doc_id"] == 6
    assert search(build_index(no_documents), odd).count() == 0


def test_preferences_share_their_prompt(spark):
    # Conversations made up for the test.
    rows = [
        (1, "chosen", 0, "user", "hi"), (1, "chosen", 1, "assistant", "good"), (1, "chosen", 2, "user", "ok"),
        (1, "rejected", 0, "user", "hi"), (1, "rejected", 1, "assistant", "bad"), (1, "rejected", 1, "assistant", "bad"),
        (2, "chosen", 0, None, None), (2, "rejected", 0, None, None), (None, "chosen", 0, "user", "lost"),
    ]  # pair 2 has equal sides
    turns = spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")
    got = {(r["pair_id"], r["part"], r["turn"]): (r["content"][r["header"] :], r["trained"]) for r in format_preferences(turns).collect()}
    assert got == {
        (1, "prompt", 0): ("hi<|end|>\n", False),
        (1, "chosen", 1): ("good<|end|>\n", True),
        (1, "chosen", 2): ("ok<|end|>\n", False),
        (1, "rejected", 1): ("bad<|end|>\n", True),
        (2, "prompt", 0): ("<|end|>\n", False),
    }
    assert format_preferences(turns.where("false")).count() == 0


def test_large_rows_are_written_one_at_a_time(spark):
    import pyarrow.parquet as pq

    rows = spark.range(30).selectExpr("id", "repeat('x', 1000) AS body").coalesce(1)
    (file,) = stored(rows, "large_rows", large_rows=True).inputFiles()
    found = pq.ParquetFile(file.removeprefix("file://"))
    assert found.metadata.num_row_groups == 30 and found.read().num_rows == 30
