"""Each text operator against a plain version on small rows made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from punchflow.llm import (components, decontamination, language_id, mixing, quality_rules, quality_votes, secret_scan,
                           simhash, token_files, url_filter, warc_bundles)
from punchflow.llm.columns import words_of

DOCS = "doc_id long, text string, lang string, source string, code string, counts string"
RULES = [("net/", "block"), ("example.net/en/", "allow")]


def prose(seed, words):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and repeated rows, a very long text, and extra columns whose names the operators use inside."""
    rows = [(None, None, None, None), (1, "", "en", "a"), (1, "", "en", "a"), (2, prose(1, 40), None, "b"), (3, prose(2, 300_000), "en", None)]
    return spark.createDataFrame([(*row, "x", "y") for row in rows], DOCS)


def test_components_match_union_find(spark):
    pick = random.Random(3)
    edges = [(pick.randrange(60), pick.randrange(60)) for _ in range(45)] + [(None, 5), (7, 7)]
    root = {n: n for e in edges for n in e if n is not None}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        if a is not None:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    linked = {n for a, b in edges if a is not None and a != b for n in (a, b)}
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {(r.node, r.component) for r in found.collect()} == {(n, find(n)) for n in linked}


def test_close_pairs_match_brute_force():
    pick = np.random.default_rng(5)
    centres = pick.integers(0, 1 << 63, 8, np.uint64)
    codes = np.unique(np.concatenate([centres ^ (np.uint64(1) << pick.integers(0, 64, 8).astype(np.uint64)) for _ in range(40)]))
    got = {frozenset(p) for a, b in simhash.close_pairs(np.zeros(len(codes), int), codes, 3) for p in zip(a.tolist(), b.tolist())}
    assert got == {frozenset((i, j)) for i in range(len(codes)) for j in range(i) if int(codes[i] ^ codes[j]).bit_count() <= 3}


def test_full_routes_are_divided_without_losing_links(spark):
    base = [random.Random(n).getrandbits(62) for n in range(20)]
    codes = sorted({c ^ 1 << bit for c in base for bit in range(0, 60, 7)})
    rows = spark.createDataFrame([(c, n) for n, c in enumerate(codes)], "code long, id long")
    whole, split = (components.connected_components(simhash.links(rows, 3, size)).orderBy("node").collect() for size in (50_000, 30))
    assert whole == split and whole


def test_near_duplicates_keep_one_of_each_group(spark, odd):
    text = prose(9, 400)
    docs = spark.createDataFrame([(5, text), (6, text.upper()), (7, text + " end"), (8, prose(10, 400))], "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert groups[5] == groups[6] == 5 and groups[8] == 8
    assert {5, 8} <= {r.doc_id for r in simhash.without_near_duplicates(docs).collect()}
    assert simhash.near_duplicates(odd).count() == 5 and simhash.without_near_duplicates(odd).columns == odd.columns


def test_secrets_match_a_plain_search(spark, odd):
    # Invented credentials, made up for this test.
    texts = ["é token = 'abcdefgh1' AKIAABCDEFGHIJKL", "PASSWORD:short", "0" * 31, "f" * 40, "api_key=api_key=12345678", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.find_secrets(docs).collect()}
    for number, text in enumerate(texts):
        plain = [(rule.kind, m.start(), m.end()) for rule in secret_scan.RULES for m in re.finditer(rule.pattern, text or "", re.ASCII)
                 if len(m[rule.group]) >= rule.least]
        assert found[number] == sorted(plain, key=lambda s: s[1])
    assert secret_scan.find_secrets(odd).count() == 5


def test_trigrams_are_mandatory():
    assert secret_scan.trigram_query("[0-9a-f]{32,}") == []
    assert secret_scan.trigram_query("abcd+") == [frozenset({frozenset({b"abc"})})]
    assert secret_scan.trigram_query("(abc|xyz)1") == [frozenset({frozenset({b"abc", b"bc1"}), frozenset({b"xyz", b"yz1"})})]


def test_languages_of_unseen_texts(spark, odd):
    letters = {"xx": "abcdef", "yy": "ghijkl", "zz": "éüøñçß"}
    rows = [(n, " ".join("".join(random.Random(n * 99 + w).choices(letters[lang], k=5)) for w in range(30)), lang)
            for n, lang in enumerate(sorted(letters) * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = language_id.learn_languages(docs.where("doc_id < 30"))
    judged = language_id.identify_language(docs.where("doc_id >= 30"), filters).join(docs, "doc_id").collect()
    assert all(r.language == r.lang and 0 <= r.score <= 1 for r in judged)
    assert {r.language for r in language_id.identify_language(odd.where("text is null or text = ''"), filters).collect()} == {"und"}


def test_languages_are_learned_from_different_texts(spark):
    rows = [(prose(n, 20), "xx") for n in range(12)]
    once, copied = (language_id.learn_languages(spark.createDataFrame(texts, "text string, lang string"), rows_per_language=12)
                    for texts in (rows, rows + 40 * rows[:6]))
    assert (once.slots == copied.slots).all()


def test_quality_of_unseen_texts(spark, odd):
    rows = [(n, prose(n, 60) if n % 2 else prose(n, 60).replace(" ", "## "), n % 2) for n in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    space = quality_votes.learn_quality(docs.drop("quality"), docs.where("doc_id < 40").select("doc_id", "quality"))
    scores = {r.doc_id: r.score for r in quality_votes.score_quality(docs, space).collect()}
    assert all((scores[n] >= 0.5) == bool(n % 2) for n in range(40, 80))
    assert all(0 <= r.score <= 1 for r in quality_votes.score_quality(odd, space).collect())


def test_benchmark_items_are_found_in_other_words(spark, odd):
    item = [f"word{n}x" for n in range(30)]
    changed = ["other" if n % 3 == 1 and n < 24 else w for n, w in enumerate(item)]
    texts = [" ".join([prose(1, 50), *item, prose(2, 50)]).upper(), " ".join([prose(3, 50), *changed, prose(4, 9)]), " ".join(item[:8]), prose(5, 200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.kind) for r in decontamination.contaminated(docs, items).distinct().collect()}
    assert found == {(0, 1, "copy"), (1, 1, "paraphrase")}
    assert decontamination.contaminated(odd, items).count() == 0
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0


def test_benchmark_items_are_found_between_rare_words(spark):
    """Rare words put in after every second word, or in place of every sixth, leave most of an item in order."""
    items = [prose(n, 36).split() for n in range(20)]
    rare = iter(f"name{n}q" for n in range(10_000))
    texts = []
    for item in items:
        put_in = [w for n, word in enumerate(item) for w in ([word, next(rare)] if n % 2 else [word])]
        swapped = [next(rare) if n % 6 == 3 else word for n, word in enumerate(item)]
        others = [word for n, word in enumerate(item) for word in (word, items[n % 20][n])]  # between other items' words
        texts += [" ".join([prose(len(texts) + 100 + k, 70), *words, prose(900 + k, 70)]) for k, words in enumerate((put_in, swapped, others))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame([(n, " ".join(i)) for n, i in enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.where("kind = 'copy'").collect()} == {(n, n // 3) for n in range(60)}


def test_short_benchmark_items_are_found_inside_running_text(spark):
    items = [prose(n, 5 + n % 8) for n in range(40)]
    docs = spark.createDataFrame([(n, " ".join([prose(n + 100, 60 + n), item, prose(n + 200, 60)])) for n, item in enumerate(items)], "doc_id long, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(n, n) for n in range(40)}


def test_documents_without_an_id_are_dropped_for_benchmark_items(spark):
    item, other = prose(1, 30), prose(2, 90)
    docs = spark.createDataFrame([(None, f"{other} {item}"), (None, other), (1, item), (2, other)], "doc_id long, text string")
    left = decontamination.without_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {tuple(r) for r in left.collect()} == {(None, other), (2, other)}


def test_common_in_order_matches_the_table_method():
    pick = random.Random(8)
    for _ in range(50):
        a, b = ([pick.randrange(6) for _ in range(pick.randint(1, 20))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            row = [0, *row[1:]] if not b else row
            new = [0]
            for j, y in enumerate(b):
                new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
            row = new
        assert decontamination.common_in_order(a, b) == row[-1]


def test_packed_blocks_round_trip():
    pick = np.random.default_rng(2)
    for values in (np.zeros(1), np.arange(4096), pick.integers(0, 50_000, 999), pick.integers(0, 1 << 32, 77), np.r_[np.ones(500), (1 << 32) - 1]):
        ids = values.astype("<u4")
        assert (token_files.unpack(token_files.pack(ids)) == ids).all()


def test_token_files_hold_what_the_tokenizer_gives(spark, odd, tokenizer):
    texts = ["It's  two\n\n spaces ", "a_b 'tis　x<|endoftext|>y", None, "ß² 12ab\t\tc", *(prose(n, 30) for n in range(20))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole, start = Tokenizer.from_file(tokenizer), 0
    for row in sorted(token_files.tokenized(docs, tokenizer).collect()):
        ids = [*whole.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert token_files.tokenized(odd, tokenizer).count() == 5


def test_quality_counts_match_a_plain_count(spark, odd):
    texts = ["a b c d e " * 9, "x\ny\nx\n\n \nx", "a\x0bb c #$ |", "one two three four five six one two three four five", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"lang": F.lit("en"), "source": F.lit("s")})
    for row in quality_rules.measured(docs).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert tuple(row.counts) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                                     len(lines), len(inside))
    assert quality_rules.passing(odd).columns == odd.columns


def test_quality_fences_follow_their_source(spark):
    rows = [(n, prose(n, 50) if n else prose(n, 50).replace(" ", "# "), "en", "plain") for n in range(120)]
    rows += [(n, prose(n, 50).replace(" ", "# "), "en", "marked") for n in range(200, 320)]
    kept = {r.doc_id for r in quality_rules.passing(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert kept == {r[0] for r in rows} - {0}


def test_copies_and_failed_documents_do_not_move_the_fences(spark):
    marked = prose(1, 50).replace(" ", "# ")
    rows = [(n, prose(n, 50), lang, "web") for lang in ("en", "de") for n in range(2, 122)]
    rows += [(n, marked, "en", "web") for n in range(200, 300)]  # copies of one page
    rows += [(n, f"{n}# #", "de", "web") for n in range(300, 400)] + [(400, marked, "de", "web")]  # too short to pass
    rows += [(500, "too short", "fr", "web"), (501, "too short", "de", "books")]
    kept = {r.doc_id for r in quality_rules.passing(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert kept == set(range(2, 122))


def test_fences_change_little_with_one_more_document(spark):
    rows = [(n, prose(n, 50), "en", "plain") for n in range(200)] + [(n, prose(n, 50).replace(" ", "# "), "en", "marked") for n in range(200, 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    fewer, more = (quality_rules.fences(quality_rules.measured(docs.where(F.col("doc_id") < n))).where("of_source = 'marked'").first() for n in (299, 300))
    assert more.fence_symbols == pytest.approx(fewer.fence_symbols, rel=0.05)


def test_urls_follow_rules_and_aliases(spark):
    link = '<link href="{}" rel="canonical">'
    rows = [(1, "http://a.NET/x", ""), (2, "http://b.org/y#top", link.format("http://a.net/x")), (3, "https://example.net/en/1", link.format("http://a.net/x")),
            (4, "http://c.org/", '<meta http-equiv="refresh" content="0; url=http://b.org/y">'), (5, "http://d.org", None), (6, None, None), (7, "a.net/x", "")]
    found = url_filter.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), spark.createDataFrame(RULES, "rule string, verdict string"))
    assert {r.page_id: (r.rule, r.verdict) for r in found.collect()} == {
        1: ("net/", "block"), 2: (None, "block"), 3: ("example.net/en/", "allow"), 4: (None, "block"), 5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow")}


def test_archives_give_back_every_page(spark):
    rows = [(1, "http://a/ü?x=1", "same"), (2, None, "same"), (3, "http://b", None), (4, "http://c", prose(1, 300_000)), (None, "http://d", "own")]
    index, folder = warc_bundles.archive(spark.createDataFrame(rows, "page_id long, url string, html string"))
    found = {r.page_id: r for r in warc_bundles.read_records(index, folder).collect()}
    assert (found[1].record_type, found[1].refers_to, found[1].payload_bytes) == ("revisit", 2, 4)
    assert all(found[n].payload.decode() == (html or "") for n, _, html in rows if n != 1)


def test_targets_share_what_small_sources_cannot_take():
    targets = mixing.shared_targets({"a": 10, "b": 100, "c": 100, None: 0})
    assert targets["a"] == 30 and targets[None] == 0 and sum(targets.values()) == pytest.approx(210)
    assert targets["b"] == pytest.approx(2 * targets["c"])


def test_shared_documents_go_where_they_are_needed():
    given = mixing.route_capacity({("a",): 100, ("a", "b"): 100, ("b", "c"): 50}, {"a": 100, "b": 50, "c": 100})
    assert given == pytest.approx({("a",): 100, ("a", "b"): 50, ("b", "c"): 100}, abs=1e-3)


def test_mix_meets_targets_alike_on_each_run(spark, odd):
    rows = [(n, prose(n, 5 + n % 40), ["a", "b", None][n % 3]) for n in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    size = F.size(words_of(F.col("text")))
    sized, plan, sizes, targets = mixing.sources_mixed(docs, size)
    taken = mixing.with_copies(sized, plan).groupBy("source").agg(F.sum(F.col("copies") * F.col("size"))).collect()
    assert all(words == pytest.approx(targets[name], rel=0.01) for name, words in taken)
    once, again = (sorted(r.doc_id for r in mixing.mixed(docs.repartition(n), size).collect()) for n in (2, 5))
    assert once == again and mixing.mixed(odd, size).columns == odd.columns
