"""Empty tables, repeated rows, clashing names and plain counterparts, on rows made up for the tests."""

import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from punchflow.llm import (decontamination, language_id, mixing, quality_rules, quality_votes, secret_scan, simhash,
                           token_files, url_filter, warc_bundles)
from punchflow.llm.columns import words_of
from test_text_operators import RULES, prose

PAGES = "page_id long, url string, html string, host string, payload string, rule string, target string"


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string")


def test_empty_tables_give_no_rows(spark, nothing, tokenizer):
    labels, items = (spark.createDataFrame([], schema) for schema in ("doc_id long, quality int", "item_id long, text string"))
    space = quality_votes.learn_quality(nothing, labels)
    results = [simhash.near_duplicates(nothing), simhash.without_near_duplicates(nothing), secret_scan.find_secrets(nothing),
               language_id.identify_language(nothing, language_id.learn_languages(nothing)), quality_votes.score_quality(nothing, space),
               decontamination.contaminated(nothing, items), token_files.tokenized(nothing, tokenizer), quality_rules.passing(nothing),
               mixing.mixed(nothing, F.size(words_of(F.col("text"))))]
    pages = spark.createDataFrame([], PAGES)
    results += [url_filter.judge_pages(pages, spark.createDataFrame(RULES, "rule string, verdict string")),
                warc_bundles.read_records(*warc_bundles.archive(pages))]
    assert [result.count() for result in results] == [0] * len(results)


def test_repeated_pages_with_other_columns(spark):
    rows = [(1, "http://a.net/x", "same"), (1, "http://a.net/x", "same"), (2, "http://b.org", "same"), (None, None, None)]
    pages = spark.createDataFrame([(*row, "h", "p", "r", "t") for row in rows], PAGES)
    judged = url_filter.judge_pages(pages, spark.createDataFrame(RULES, "rule string, verdict string"))
    assert sorted((r.page_id or 0, r.verdict) for r in judged.collect()) == [(0, "allow"), (1, "block"), (1, "block"), (2, "allow")]
    records = warc_bundles.read_records(*warc_bundles.archive(pages)).collect()
    assert sorted((r.page_id or 0, r.record_type) for r in records) == [(0, "response"), (1, "revisit"), (1, "revisit"), (2, "response")]


@pytest.mark.parametrize("markup", ["<![foo[ x ]]>", "<![1]>", "<![CDATA[ x ]]>", "<!DOCTYPE [", "<!-- x -->", "<![endif]-->"])
def test_links_after_broken_markup_count(markup):
    link = '<link rel="canonical" href="/b">'
    assert "http://a/b" in url_filter.alias_links("http://a/", link + markup)
    if markup != "<!DOCTYPE [":
        assert url_filter.alias_links("http://a/", markup + link) == ["http://a/b"]


def test_fingerprints_match_a_plain_count():
    for text in ["", "One", "one two", "One TWO three four É", prose(4, 300), "same words " * 40]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        plain = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(simhash.shingle_hashes(text.encode(), 3)) == plain


def test_votes_match_a_plain_loop():
    texts = [prose(n, 40).replace(" ", "# " if n % 2 else " ").encode() for n in range(60)]
    counts = quality_votes.term_counts(texts)
    space = quality_votes.LabelledSpace.of(counts[:40], np.arange(40) % 2, 8)
    for row, score in zip(counts[40:], space.votes(counts[40:], 5)):
        place = quality_votes._unit(quality_votes._weighted(row[None], space.weights) @ space.axes)[0]
        nearest = sorted(((float(place @ vector), label) for vector, label in zip(space.vectors, space.labels)), reverse=True)[:5]
        weights = [max(near, 1e-6) ** 4 for near, _ in nearest]
        assert score == pytest.approx(sum(w * label for w, (_, label) in zip(weights, nearest)) / sum(weights), abs=1e-3)


def test_rules_with_capitals_beyond_ascii(spark):
    rule = secret_scan.Rule("key", "CLÉ=[0-9]+", 0, 1)
    docs = spark.createDataFrame([(1, "x CLÉ=12345"), (2, "clé=12345")], "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.find_secrets(docs, rules=[rule]).collect()}
    assert found == {1: [("key", 2, 11)], 2: []}


def test_documents_without_words_are_not_taken_too_often(spark):
    rows = [(n, "" if n % 2 else prose(n, 20), "small") for n in range(20)] + [(n, prose(n, 300), "large") for n in range(100, 160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sized, plan, _, _ = mixing.sources_mixed(docs, F.size(words_of(F.col("text"))))
    assert mixing.with_copies(sized, plan).agg(F.max("copies")).first()[0] <= 3


def test_the_pipeline_drops_what_each_stage_finds(spark, tmp_path):
    item = prose(1000, 30)
    texts = {n: prose(n, 200) for n in range(60)}
    texts |= {60: texts[3], 61: f"{prose(61, 100)} {item} {prose(62, 100)}", 62: "too short", 63: "again and again " * 60}
    rows = [(n, text, "en", "web" if n % 3 else "books", len(text)) for n, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in found}
    assert not kept & {60, 61, 62, 63} and len(kept) > 30
    starts = sorted((r.start, r.n_tokens) for r in found)
    assert all(a + size == b for (a, size), (b, _) in zip(starts, starts[1:]))


def test_words_beyond_the_memory_are_encoded_alike(tokenizer, monkeypatch):
    with open(tokenizer, encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    monkeypatch.setattr(token_files, "MEMORY_PIECES", 10)
    texts = [prose(n, 50) + " É ö12 ＡＢ ǅ́x ªº" for n in range(5)] * 2
    texts += ["", " ", "two  spaces here", " first", "a \n b", "its author's,\nnext", "word \u00a0x", "x<|endoftext|> y", "漢字 1.5% (x)_y"]
    expected = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected
    monkeypatch.setattr(token_files, "PORTION_BYTES", 300)
    portions = list(token_files.in_portions(pa.array(texts)))
    assert len(portions) > 5 and [ids.tolist() for portion in portions for ids in encoder.encode(portion)] == expected
