"""Corpus operators against brute force, round trips and held-out accuracy, on small rows made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.accumulators import AccumulatorParam
from pyspark.sql import GroupedData
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwatch.llm import (bpe, classifier, decontaminate, fingerprints, near_duplicates, quality, queries, sequences,
                            substrings, suffixes, toxicity, url_terms)
from shelfwatch.llm.words import PIECE_BYTES
from shelfwatch.operators.components import components
from shelfwatch.session import run_dir

ODD = [None, "", " \n\t", "one", "It's 12³ naïve ÉTÉ e\u0301!", "a\x1cb \u3000 c", "ha" * 3000, "<|endoftext|>x<|startoftext|> y",
       "日本語 テスト 👍🏽", "Σ ΟΔΟΣ İ ß"]


def made_up_rows(seed: int, n: int = 60) -> list[tuple]:
    """Ids with gaps, a null and repeats; texts with copies, shared passages and loops."""
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("to", "ra", "mi", "So", "le") for b in ("n", "k!", "va", "ü", "")]
    text = lambda k: " ".join(rng.choice(words) for _ in range(k))
    passage, rows = text(45), []
    for i in range(n):
        kind = i % 6
        body = (text(rng.randint(0, 90)) if kind < 2 or not rows else
                f"{text(9)}\n{passage} {text(7)}" if kind == 2 else
                (rng.choice(rows)[1] or "") if kind == 3 else
                re.sub(r"\w+", "changed", rng.choice(rows)[1] or "", count=1) if kind == 4 else "loop " * rng.randint(1, 60))
        rows.append((i * 3, body))
    return rows + [(7000 + k, t) for k, t in enumerate(ODD)] + [rows[5], (None, rows[6][1]), (9, "another text under a used id")]


@pytest.fixture(scope="module", params=[1, 2])
def rows(request):
    return made_up_rows(request.param)


def table(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, repeated string").repartition(3)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(queries.vocabulary_path())


def test_token_ids_equal_the_library_and_decode(spark, rows, library):
    docs = table(spark, rows).withColumn("ids", bpe.encode(spark, "text", queries.vocabulary_path()))
    for text, ids, decoded in docs.select("text", "ids", bpe.decode(spark, "ids", queries.vocabulary_path())).collect():
        assert ids == library.encode(text or "", add_special_tokens=False).ids
        assert decoded == library.decode(ids, skip_special_tokens=False)


def test_earlier_merge_goes_first_within_a_word(library):
    own = bpe.Vocabulary(bpe.read_vocabulary(queries.vocabulary_path()))
    rng = random.Random(3)
    texts = ["".join(rng.choice("thinganderoe'") for _ in range(rng.randint(1, 40))) for _ in range(3000)]
    ids, lengths = own.encode(texts)
    for text, part in zip(texts, np.split(ids, np.cumsum(lengths)[:-1])):
        assert part.tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark, rows, library):
    index = sequences.write_sequences(table(spark, rows), queries.vocabulary_path(), run_dir(spark, "test"), end_id=2)
    found = sequences.corpus_starts(sequences.read_documents(index)).collect()
    start = 0
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    for row, (doc_id, text) in zip(sorted(found, key=lambda r: r.start), order, strict=True):
        ids = np.frombuffer(row.ids_le32, "<u4").tolist()
        assert (row.doc_id, row.start, ids) == (doc_id, start, library.encode(text or "", add_special_tokens=False).ids + [2])
        start += row.n_tokens


def shingles(text, size):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(zip(*(found[k:] for k in range(size)))) if len(found) >= size else frozenset([tuple(found)] if found else [])


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, rows, size):
    sets, group = [shingles(t, size) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    found = near_duplicates.near_duplicates(table(spark, rows), size)
    assert Counter((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found.collect()) == Counter(
        (r[0], len(s), least[g], r[0] == least[g]) for r, s, g in zip(rows, sets, group))


def test_alike_sets_with_unlike_signatures_are_linked(spark):
    whole = np.sort(np.array([7222882105210821168, 6680598812819383455, 2730933214008270873, 6331153997646625208,
                              5224656101619993321], np.uint64))
    part = whole[whole != 5224656101619993321]  # 80 % alike, but only 105 of 160 minima agree
    brief = near_duplicates.signatures([whole, part]).astype(np.uint16)
    assert (brief[0] == brief[1]).sum() == 105
    contents = spark.createDataFrame(
        [(node, bytearray(brief[k].tobytes()), bytearray(s.tobytes())) for node, k, s in ((1, 0, whole), (2, 1, part), (3, 0, whole))],
        "node long, signature binary, shingles binary")
    members = spark.createDataFrame([(7, 1), (7, 2), (7, 3)], "band long, node long")
    labels = spark.createDataFrame([(1, 1), (2, 2), (3, 1)], "node long, label long")
    assert [tuple(r) for r in near_duplicates._bridges(members, labels, contents, 80).collect()] == [(1, 2)]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(5, k) for k in range(50, 90)] + [(7, 7)]
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 100 for i in range(100, 141)}, **{k: 5 for k in (5, *range(50, 90))}, 7: 7}


def test_repeated_words_equal_brute_force(spark, rows):
    size, first = 20, {}
    texts = [((r[0] is not None, r[0] or 0), re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows]
    for doc, own in texts:
        for k in range(len(own) - size + 1):
            key = tuple(own[k : k + size])
            first[key] = min(first.get(key, (doc, k)), (doc, k))
    expected = Counter()
    for doc, own in texts:
        gone = {k + j for k in range(len(own) - size + 1) if first[tuple(own[k : k + size])] != (doc, k) for j in range(size)}
        expected[doc[1] if doc[0] else None, " ".join(w for k, w in enumerate(own) if k not in gone)] += 1
    found = substrings.repeated_words(table(spark, rows), name="spans").select(
        "doc_id", "repeated", substrings.kept_text("text", "spans").alias("kept")).collect()
    assert all(r.repeated == "x" for r in found)
    assert Counter((r.doc_id, " ".join(re.findall(r"[^\x20\x09-\x0D]+", r.kept or ""))) for r in found) == expected


def test_repeated_words_are_told_across_small_batches(spark):
    # every text holds one of four passages around the same eight words, so that a bucket spans many batches
    random.seed(5)
    ends = [[f"{side}{k}x{i}" for i in range(14)] for k in range(2) for side in "ab"]
    core = [f"core{i}" for i in range(8)]
    texts = [[*random.choice(ends), *core, *random.choice(ends), f"own{i}"] for i in range(300)]
    seen, expected = set(), {}
    for i, own in enumerate(texts):
        windows = [tuple(own[k : k + 20]) for k in range(len(own) - 19)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(20)}
        seen.update(windows)
        expected[i] = [w for k, w in enumerate(own) if k not in gone]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = substrings.repeated_words(docs).select("doc_id", substrings.kept_text("text", "repeated")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {i: t.split() for i, t in found} == expected


def test_window_numbers_are_equal_only_for_equal_windows():
    random.seed(6)
    words = np.array([random.randrange(2) for _ in range(400)])
    for window in (1, 2, 5, 8, 13):
        numbers = substrings.window_numbers(words, window).tolist()
        windows = [tuple(words[k : k + window].tolist()) for k in range(len(words) - window + 1)]
        assert len(numbers) == len(windows) and len(set(zip(numbers, windows))) == len(set(numbers)) == len(set(windows))


def test_repeated_bytes_equal_brute_force(spark, rows):
    size = 120
    texts = [(i, (t or "").encode()) for i, t in rows]
    counts = Counter(t[k : k + size] for _, t in texts for k in range(len(t) - size + 1))
    expected = Counter()
    for doc, own in texts:
        gone = {k + j for k in range(len(own) - size + 1) if counts[own[k : k + size]] > 1 for j in range(size)}
        expected[doc, bytes(b for k, b in enumerate(own) if k not in gone), len(gone)] += 1
    found = suffixes.repeated_bytes(table(spark, rows), size, name="spans").select("doc_id", suffixes.kept_bytes("text", "spans").alias("k"))
    assert Counter((r.doc_id, bytes(r.k.bytes), r.k.n_removed) for r in found.collect()) == expected


def test_suffix_order():
    rng = random.Random(4)
    for _ in range(500):
        text = "".join(rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(1, 40))).encode()
        order = suffixes.suffix_order(text, 50)
        assert order == sorted(range(len(text)), key=lambda i: text[i:])


def test_benchmark_hits_equal_brute_force_in_one_and_many_blocks(spark, rows):
    items = [(1, rows[2][1]), (2, "Tora, MIVA"), (3, ""), (4, None), (2, rows[8][1]), (5, "ton")]
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, text in items:
        own = find(text)
        for k in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[k : k + 10])].add(str(item))
    expected = Counter()
    for doc, text in rows:
        own, hit, found = find(text), set(), set()
        for window, its in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= its
        expected[doc, len(own), len(hit), tuple(sorted(found)), " ".join(w for k, w in enumerate(own) if k not in hit)] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (10, 1_000_000):
        hits = table(spark, rows).withColumn("hits", decontaminate.benchmark_hits("text", benchmark, block_chars=size))
        found = hits.select("doc_id", "hits.n_words", decontaminate.n_hit(F.col("hits")), "hits.items",
                            decontaminate.remove_hits("text", F.col("hits")))
        assert Counter((a, b, c, tuple(d), " ".join(find(e))) for a, b, c, d, e in found.collect()) == expected


def test_hits_are_removed_in_the_process_that_finds_them(spark):
    """Each further Python step of a task has a process of its own, which keeps its memory."""
    docs = spark.createDataFrame([(1, "Keep this. One two, three! And this."), (2, "Nothing  here"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    hits = docs.withColumn("hits", decontaminate.benchmark_hits("text", items))
    rest = hits.where(decontaminate.n_hit(F.col("hits")) < 5).select("doc_id", decontaminate.remove_hits("text", F.col("hits")))
    assert dict(map(tuple, rest.collect())) == {1: "Keep this. And this.", 2: "Nothing  here", 3: ""}
    plan = rest._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall("ArrowEvalPython", plan)) == 1


def test_next_text_follows_descending_ids(spark):
    rows = [(i * i * 40_000, f"text {i}") for i in range(40)] + [(3, "a"), (4, "b")]
    found = {r.id: r.next.text for r in fingerprints.with_next_text(
        spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text", F.lit(1)).collect()}
    order = sorted(rows, reverse=True)
    assert found == {a[0]: b[1] for a, b in zip(order, order[1:] + order[:1])}


def test_fingerprints_are_alike_for_copies_and_small_edits(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("n_chars > 1500").select("doc_id", "text")
    lexicon = fingerprints.lexicon(docs)
    own = fingerprints.fingerprint(F.col("text"), lexicon)
    edited = fingerprints.fingerprint(F.concat(F.col("text"), F.lit(" an added end")), lexicon)
    other = fingerprints.fingerprint(F.reverse("text"), lexicon)
    means = docs.select(own.alias("a"), edited.alias("b"), other.alias("c")).select(
        F.avg(fingerprints.likeness(F.col("a"), F.col("a"))), F.avg(fingerprints.likeness(F.col("a"), F.col("b"))),
        F.avg(fingerprints.likeness(F.col("a"), F.col("c")))).first()
    assert means[0] == 1 and means[1] > 0.9 and means[2] < 0.2


def test_half_edited_long_texts_stay_alike(spark):
    # 40 long texts of 1,500 terms each; the second half of each is replaced by another's
    random.seed(7)
    terms = [f"term{i}" for i in range(15_000)]
    texts = [random.sample(terms, 1500) for _ in range(40)]
    rows = [(" ".join(a), " ".join(a[:750] + b[:750]), " ".join(b)) for a, b in zip(texts, texts[1:] + texts[:1])]
    docs = spark.createDataFrame(rows, "text string, edited string, other string")
    lexicon = fingerprints.lexicon(docs, least=0, most=0.5)
    own, edited, other = (fingerprints.fingerprint(F.col(c), lexicon) for c in docs.columns)
    found = docs.select(fingerprints.likeness(own, edited).alias("edited"), fingerprints.likeness(own, other).alias("other"))
    assert found.where("edited > 0").count() >= 39
    assert found.where("edited > other").count() >= 39


def test_every_term_of_the_lexicon_counts_in_fingerprints(spark):
    docs = spark.createDataFrame([(f"term{i}",) for i in range(200)], "text string")
    lexicon = fingerprints.lexicon(docs, least=0, most=0.5)
    base = " ".join(f"term{i}" for i in range(100))
    longer = docs.select(fingerprints.fingerprint(F.lit(base), lexicon).alias("a"), fingerprints.fingerprint(
        F.concat(F.lit(base + " "), "text"), lexicon).alias("b"), "text")
    assert longer.where("a <> b").count() == 100
    # only the second text has a term of the lexicon
    plain, mixed = (F.lit(" ".join(f"w{i}" for i in range(n)) + end) for n, end in ((40, ""), (40, " term1")))
    found = docs.limit(1).select(fingerprints.text_likeness(
        plain, fingerprints.described(plain, lexicon), mixed, fingerprints.described(mixed, lexicon)))
    assert found.first()[0] > 0.9


def test_lexicon_has_exactly_the_terms_in_the_band(spark):
    # 20,000 terms of one document each, and ten that a fifth of all documents have
    rows = [(" ".join([f"rare{i}x{k}" for k in range(200)] + [f"mid{k}" for k in range(10) if i % 5 == 0]),) for i in range(100)]
    docs = spark.createDataFrame(rows, "text string")
    lexicon = fingerprints.lexicon(docs, least=0.015, most=0.5)
    sizes = spark.range(1).select(F.aggregate(lexicon, F.lit(0), lambda n, slot: n + F.size(slot)))
    assert sizes.first()[0] == 10
    found = docs.select(fingerprints.described(F.col("text"), lexicon)["in_band"].alias("found"))
    assert found.where("found").count() == 20


def test_url_parts_rules_and_terms(spark):
    urls = {"http://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", False),
            "https://example.net": ("example.net", "", None, False), "x://net/": ("net", "/", "net/", False),
            "no scheme/net/": ("", "", None, False), "http://cheap-pills.org/a": ("cheap-pills.org", "/a", None, True),
            "http://x.org/cheapest": ("x.org", "/cheapest", None, False), "http://x.org/casino1": ("x.org", "/casino1", None, True),
            "http://x.org?u=a://b/fr/": ("x.org", "", None, False), None: ("", "", None, False)}
    host, path = url_terms.host_and_path(F.col("url"))
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(
        "url", host.alias("host"), path.alias("path"), url_terms.rejected(url_terms.term_hits("url")).alias("bad"))
    for r in rows.withColumn("fit", url_terms.matching_rule(F.col("host"), F.col("path"))).collect():
        assert (r.host, r.path, r.fit and r.fit.rule, r.bad) == urls[r.url]


def test_disguised_words_are_restored(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    restorer = toxicity.Restorer(toxicity.letter_costs(toxicity.letter_counts(docs)))
    # disguises made up for this test
    texts = ["an idi0t, really", "what a m0r0n", "i d i o t", "tr4$h and idiiiiot", "nothing to see here"]
    assert restorer.restore(pa.array(texts)).to_pylist() == [
        "an idiot really", "what a moron", "idiot", "trash and idiot", "nothing to see here"]
    apart = ["m 0 r o n", "an i d 1 o t", "s c u m.", "the \"s c u m!\"", "m-0-r-0-n", "c l ö w n", "il y a à", "1 4 5 5 and 1.3.4"]
    assert restorer.restore(pa.array(apart)).to_pylist() == [
        "moron", "an idiot", "scum.", "the \"scum!\"", "moron", "clöwn", "il y a à", "1 4 5 5 and 1.3.4"]


def test_doubled_letters_are_written_once_where_that_is_the_frequent_word(spark):
    # sentences and disguises made up for this test
    docs = spark.createDataFrame([("a good but stupid clown, the moron; too good to été",)] * 6 + [("stuupid " * 50,)], "text string")
    restorer = toxicity.Restorer(toxicity.letter_costs(toxicity.letter_counts(docs)), toxicity.frequent_words(docs))
    texts = ["Stuupid, mooron!", "cllown m00ron", "too good to be a goood book", "éété"]
    assert restorer.restore(pa.array(texts)).to_pylist() == ["stupid, moron!", "clown moron", "too good to be a good book", "été"]


@pytest.mark.parametrize("query, label, least", [(queries.quality_scores, "quality", 0.98), (queries.toxicity_scores, "toxic", 0.95)])
def test_held_out_accuracy(spark, data_root, query, label, least):
    tables = f"{data_root}/sf0.1"
    found = query(spark, tables).where("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    assert found.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_scores_read_texts_in_small_pieces(spark):
    def counted(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        assert column.nbytes < 2 * PIECE_BYTES
        return quality.shape_grams(column)

    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.repeat(F.lit("A few words. "), 300).alias("text")).coalesce(1)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("label"))
    model = classifier.train(docs, labels, counted)
    assert docs.select(classifier.score(docs, "text", model, counted).alias("score")).where("score between 0 and 1").count() == 500


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert substrings.repeated_words(docs).count() == 0
    assert suffixes.repeated_bytes(docs).count() == 0
    assert sequences.write_sequences(docs, queries.vocabulary_path(), run_dir(spark, "test"), end_id=2).count() == 0
    model = classifier.train(docs, spark.createDataFrame([], "doc_id long, label int"), quality.shape_grams)
    assert docs.select(classifier.score(docs, "text", model, quality.shape_grams)).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert one.select(decontaminate.n_hit(decontaminate.benchmark_hits("text", items))).first()[0] == 0
    assert fingerprints.with_next_text(docs, "doc_id", "text", F.lit(1)).count() == 0


def test_pipeline_on_odd_tables(spark, data_root):
    import corpus_pipeline

    found = corpus_pipeline.run(spark, f"{data_root}/odd")
    assert 0 < found.count() < spark.read.parquet(f"{data_root}/odd/documents.parquet").count()
    assert found.where("ids is null").count() == 0


class Largest(AccumulatorParam):
    def zero(self, value):
        return value

    def addInPlace(self, a, b):
        return max(a, b)


def test_a_bucket_of_unlinked_texts_is_compared_in_bounded_tiles(spark, monkeypatch):
    """Texts made up here: all share a bucket, and 20 have a near copy."""
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 64)
    rng = random.Random(12)
    texts = [[f"s{i}" for i in range(60)] + [f"w{rng.randrange(10**9)}" for _ in range(40)] for _ in range(500)]
    texts += [words[:-1] + ["end"] for words in texts[:20]]
    sets = near_duplicates.shingle_sets(pa.array([" ".join(t) for t in texts]), 1)
    nodes = [near_duplicates.node_of(s) for s in sets]
    brief = near_duplicates.signatures(sets).astype(np.uint16)
    brief[:, : near_duplicates.ROWS] = 7
    contents = spark.createDataFrame([(n, b.tobytes(), s.tobytes()) for n, b, s in zip(nodes, brief, sets)],
                                     "node long, signature binary, shingles binary")
    members = contents.select(F.lit(1).cast("long").alias("band"), "node")
    largest, apply = spark.sparkContext.accumulator(0, Largest()), GroupedData.applyInArrow

    def counted(self, function, schema):
        def step(table):
            largest.add(table.num_rows)
            return function(table)

        return apply(self, step, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", counted)
    found = near_duplicates._bridges(members, contents.select("node", F.col("node").alias("label")), contents, 80).collect()
    assert {tuple(sorted(r)) for r in found} == {tuple(sorted((nodes[i], nodes[500 + i]))) for i in range(20)}
    assert 64 < largest.value < 4 * 64
