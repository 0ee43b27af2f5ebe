"""The corpus jobs on a small folder of tables, against plain Python and held-out rows."""

import hashlib
import zlib

import pytest

from salarium.llm import queries


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def documents(spark, small):
    return {row["doc_id"]: row for row in spark.read.parquet(f"{small}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def no_tables(spark, small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "pages"):
        spark.read.parquet(f"{small}/{name}.parquet").where("false").write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_fingerprints_and_edited_texts(spark, small, documents):
    found = {row["doc_id"]: row for row in queries.document_fingerprints(spark, small).collect()}
    ids = sorted(documents)
    prints = {}
    for at, doc_id in enumerate(ids):
        text, following = documents[doc_id]["text"] or "", documents[ids[(at + 1) % len(ids)]]["text"] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        row = found[doc_id]
        assert row["n_chars"] == len(text) and row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= row["near_next"] <= 1 and prints.setdefault(text, row["fingerprint"]) == row["fingerprint"]


def test_mix_meets_its_targets(spark, small, documents):
    rows = queries.mixed_documents(spark, small).collect()
    assert len(rows) == len(documents)
    for source in {row["source"] for row in rows}:
        own = [row for row in rows if row["source"] == source]
        assert own[0]["source_size"] == sum(row["size"] for row in own)
        assert abs(sum(row["taken"] for row in own) - own[0]["target"]) <= max(row["size"] for row in own) / 2 + 1
        assert all(row["taken"] <= 2 * row["size"] for row in own)


def test_packed_pieces_hold_the_tokenizers_ids(spark, small, documents):
    from salarium.llm.tokens import Encoder, vocabulary_path

    tokenizer = Encoder(vocabulary_path()).tokenizer
    rows = queries.packed_documents(spark, small).collect()
    for row in rows:
        ids = tokenizer.encode(documents[row["doc_id"]]["text"] or "", add_special_tokens=False).ids + [1]
        cut = ids[row["start"] : row["start"] + row["length"]]
        assert row["ids_crc32"] == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in cut))
        assert row["length"] == min(4096, len(ids) - row["start"])
    total = sum(row["length"] for row in rows)
    assert len({row["sequence_id"] for row in rows}) <= 1.05 * total / 4096 + 1


def test_models_are_right_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    langs = {row["doc_id"]: row["lang"] for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = [row for row in queries.document_languages(spark, folder).collect() if row["held_out"] and langs[row["doc_id"]]]
    assert sum(row["lang_pred"] == langs[row["doc_id"]] for row in found) > 0.97 * len(found) > 100
    marks = {row["doc_id"]: row["quality"] for row in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    scored = [row for row in queries.document_quality(spark, folder).collect() if row["held_out"] and row["doc_id"] in marks]
    assert sum(row["predicted"] == marks[row["doc_id"]] for row in scored) > 0.9 * len(scored) > 50


@pytest.mark.parametrize("job", [queries.document_languages, queries.document_quality, queries.mixed_documents, queries.page_main_texts])
def test_empty_tables_give_empty_results(spark, small, no_tables, job):
    assert job(spark, no_tables).collect() == []
    assert job(spark, no_tables).columns == job(spark, small).columns


def test_number_signs_are_no_letters():
    from salarium.llm.language import has_letter

    assert not any(map(has_letter, ["½ 12", "Ⅷ", "②", "", "_ 5"])) and all(map(has_letter, ["½a", "Ⅷ é", "日", "1x"]))
