"""Corpus operators against brute force, exact counts and held-out rows.  All texts are made up for the tests."""

import hashlib
import json
import os
import random
import re
from fractions import Fraction

import pytest

from strata.llm import compression, decontamination, line_dedup, mixing, near_duplicates, personal_data, quality, queries, token_counts, toxicity, transcripts

SCHEMA = "doc_id long, text string, source string, key long, size long, label int"


def words(rng, n, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Near copies with growing edits, exact copies, a shared passage, and odd rows; columns that operators use inside."""
    rng = random.Random(1)
    passage = words(rng, 60)
    texts = [None, "", "  \n\t", "one", "one two three four", "One  TWO three four", "é ü ß 🎉 \n x"]
    for family in range(4):
        base = words(rng, 80 + 60 * family)
        for edits in range(9):
            copy = list(base)
            for at in rng.sample(range(len(copy)), edits):
                copy[at] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(copy[: len(copy) // 2]) + "\n" + " ".join(copy[len(copy) // 2 :]))
        texts += [" ".join(base)] * 2
    texts += [" ".join(words(rng, 300) + passage + words(rng, 10)) for _ in range(6)] + [" ".join(words(rng, 20_000))]
    return spark.createDataFrame([(i * 3 % 101 + 101 * (i // 101), t, ["a", None, "b"][i % 3], 1, 2, 0) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}


def runs(text, width=5, lower=True):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    found = [w.lower() for w in found] if lower else found
    return {tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


def test_near_duplicates_match_brute_force(docs, none):
    sets = {i: runs(t) for i, t in rows(docs, "text").items()}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and Fraction(len(sets[i] & sets[j]), len(sets[i] | sets[j])) >= Fraction(3, 4):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    assert rows(near_duplicates.near_duplicates(docs), "n_shingles", "component_id") == {i: (len(s), find(i)) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(none).count() == 0


def test_line_dedup_matches_brute_force(docs, none):
    lines = [(i, k, runs(line, lower=False)) for i, t in sorted(rows(docs, "text").items()) for k, line in enumerate((t or "").split("\n")) if runs(line)]
    expected = {i: [] for i in rows(docs, "text")}
    for n, (i, k, own) in enumerate(lines):
        if any(len(own & other) >= 0.75 * len(own | other) for _, _, other in lines[:n]):
            expected[i].append(k)
    found = line_dedup.dedup_lines(docs)
    assert rows(found, "removed_lines") == expected
    for i, text in rows(found, "text").items():
        before = rows(docs.where(f"doc_id = {i}"), "text")[i] if expected[i] else None
        assert not expected[i] or text == "\n".join(x for k, x in enumerate(before.split("\n")) if k not in expected[i])
    assert line_dedup.dedup_lines(none).count() == 0


def test_line_dedup_removes_equal_short_lines(spark):
    texts = {1: "Read more\n\nend", 2: "Read  more\nread more\n\nShare this page now", 3: "Share this page now\nend\nShare this page", 4: "end"}
    found = line_dedup.dedup_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert rows(found, "removed_lines", "text") == {1: ([], texts[1]), 2: ([0], "read more\n\nShare this page now"), 3: ([0, 1], "Share this page"), 4: ([0], "")}


def test_line_dedup_rules_out_distant_lines_by_their_sketches(spark):
    rng = random.Random(12)
    base = words(rng, 150)
    # Made-up lines: 30 that share a third of their words, and so some rare runs, and one nearly equal to the first.
    texts = [" ".join(base[:50] + words(rng, 100)) for _ in range(30)]
    texts.append(texts[0] + " end")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lines = line_dedup.line_words(docs)
    pairs = [((b, 0), (a, 0)) for b in range(31) for a in range(b)]
    pairs = spark.createDataFrame(pairs, "x struct<doc_id:long,line_no:int>, y struct<doc_id:long,line_no:int>")
    assert [(r["x"]["doc_id"], r["y"]["doc_id"]) for r in line_dedup._close_pairs(lines, pairs, 0.75).collect()] == [(30, 0)]
    assert {i: r for i, r in rows(line_dedup.dedup_lines(docs), "removed_lines").items() if r} == {30: [0]}


def test_line_dedup_hashes_each_run_once(spark):
    assert str(line_dedup._ranked()).count("xxhash64") == 1


def test_line_sketches_keep_rows_of_equal_places_apart(spark):
    found = spark.createDataFrame([((1, 0), [5, 70]), ((1, 0), [5, 70]), ((1, 0), [6, 70])], "at struct<doc_id:long,line_no:int>, tokens array<long>")
    assert sorted((r["size"], r["bits0"], r["bits1"], r["bits2"], r["bits3"]) for r in line_dedup._sketches(found).collect()) == [(2, 32, 64, 0, 0)] * 2 + [(2, 64, 64, 0, 0)]


def test_line_dedup_splits_words_at_any_white_space(spark):
    texts = {1: "a\tb\vc\fd e", 2: " a b  c d\te\r\n\t\r\nx"}
    found = line_dedup.dedup_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert rows(found, "removed_lines", "text") == {1: ([], texts[1]), 2: ([0], "\t\r\nx")}


def test_compression_rules(spark, none):
    rng = random.Random(2)
    texts = {0: " ".join(words(rng, 400)), 1: "again and again " * 300, 2: "".join(chr(rng.randrange(33, 0x2FFF)) for _ in range(4000)), 3: None, 4: "a b\na b\n\n\n|x| é", 5: " ".join("abcdefgh" + "xabcdefgh")}
    found = {r["doc_id"]: r for r in compression.compression_rules(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert [found[i]["in_band"] for i in range(4)] == [True, False, False, True]
    assert [found[4][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines")] == [6, 8, 2, 1]
    assert [found[i]["n_repeat_words"] for i in (0, 1, 3, 5)] == [0, 900, 0, 16]
    assert compression.compression_rules(none).count() == 0


def test_compression_judges_the_end_of_a_text():
    rng = random.Random(8)
    prose = " ".join(words(rng, 2000, 300)).encode()
    noise = bytes(rng.randrange(33, 127) for _ in range(4000))  # made up for the test
    compressor = compression.zstandard.ZstdCompressor(level=compression.LEVEL)
    ratio, bad, in_band = compression.ratios(prose[:4096] + noise, compressor)
    assert 0.25 <= ratio <= 0.72 and bad == 4000 / 8096 and not in_band
    assert compression.ratios(prose[:8096], compressor)[1:] == (0.0, True)


def test_token_counts_equal_the_library(docs, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    expected = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows(docs, "text").items()}
    assert rows(token_counts.count_tokens(docs, path), "n_bytes", "n_tokens") == expected
    assert token_counts.count_tokens(none, path).count() == 0
    with open(path, encoding="utf-8") as file:
        transducer = token_counts.CountingTransducer(file.read())
    for text in ("<|endoftext|> a<|endoftext|>", "it's  we'll\n\n x", "12345 ٣٤٥ 日本語", "a<|endoftext|>" * 3000, "!?" * 200, "ab" * 70_000, "word " * 30_000, "\x1c\x85 　y"):
        assert transducer.count(text) == len(library.encode(text, add_special_tokens=False).ids), text[:20]


def test_mix_takes_its_targets_from_disjoint_blocks(docs, none):
    assert mixing.targets({"a": 100, "b": 10, None: 90}) == {"b": 30.0, "a": 42.5, None: 127.5}
    found = mixing.mix_plan(docs, shard_words=2000).join(docs.select("doc_id", "source"), "doc_id").collect()
    taken = {}
    for r in found:
        taken.setdefault((r["source"], r["target"], r["source_size"]), []).append(sum(p["words"] for p in r["pieces"]))
        for copy in {p["copy"] for p in r["pieces"]}:
            spans = sorted((p["first"], p["words"]) for p in r["pieces"] if p["copy"] == copy)
            assert all(a + n <= b for (a, n), (b, _) in zip(spans, spans[1:], strict=False))
            assert spans[-1][0] + spans[-1][1] <= r["size"]
        assert taken[r["source"], r["target"], r["source_size"]][-1] <= 3 * r["size"]
    assert all(abs(sum(own) - target) <= mixing.BLOCK_WORDS for (_, target, _), own in taken.items())
    again = mixing.mix_plan(docs.repartition(5), shard_words=2000)
    assert rows(again, "pieces") == {r["doc_id"]: r["pieces"] for r in found}
    pieces = mixing.mixed(docs).collect()
    assert sum(len(p["text"].split()) for p in pieces) == sum(map(sum, taken.values()))
    assert mixing.mix_plan(none).count() == 0 and mixing.mixed(none).count() == 0


def test_benchmark_items_are_found_in_long_documents(spark, docs, none):
    texts = rows(docs, "text")
    long_ = max(texts, key=lambda i: len(texts[i] or ""))
    inside = texts[long_].split()
    changed = inside[900:960]
    changed[30] = "other"
    items = [(1, " ".join(inside[7000:7040]).upper()), (2, " ".join(changed)), (3, " ".join(inside[5:10] + ["never"] * 30)), (4, None), (5, ""), (6, "absent " * 8)]
    found = decontamination.contained_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(long_, 1), (long_, 2)}
    assert decontamination.contained_items(none, spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert decontamination.contained_items(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_short_benchmark_items_are_found_inside_documents(spark):
    texts = spark.createDataFrame([(1, "we know that Water boils at noon or so"), (2, "water boils"), (3, "boils water at"), (4, "")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "water boils at"), (2, "Noon"), (3, "water  boils"), (4, "")], "item_id long, text string")
    found = decontamination.contained_items(texts, items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["containment"]) for r in found) == [(1, 1, 1.0), (1, 2, 1.0), (1, 3, 1.0), (2, 3, 1.0)]


def test_personal_data():
    text = "ä bob.x@mail.example.org, 10.0.0.1 or 300.1.1.1; 4111 1111 1111 1111 and +1 (555) 010-9999."  # made-up items
    strict = personal_data.strict_spans(text)
    assert [(personal_data.KINDS[k], text[a:b]) for k, a, b in strict] == [("email", "bob.x@mail.example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    rng = random.Random(4)
    kinds = [lambda: f"u{rng.randrange(99)}@m{rng.randrange(9)}.example.com", lambda: ".".join(str(rng.randrange(256)) for _ in range(4)), lambda: str(rng.randrange(10**15, 10**16)), lambda: f"+1 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}", lambda: str(rng.randrange(3000))]
    model = personal_data.fit_spans([f"the {rng.choice(kinds)()} thing" for _ in range(120)])
    assert ["pay 1234567812345678 in 2020"[a:b] for _, a, b in model.spans("pay 1234567812345678 in 2020")] == ["1234567812345678"]


def test_personal_data_counts_each_kind(spark, scratch):
    # Made-up items; the last text has an address part of more digits than Python turns into a number.
    texts = ["a@b.example, c@d.example and +1 (555) 010-9999", "10.0.0.1, 10.0.0.2, 4111 1111 1111 1111", "none", None, f"{'0' * 5000}1.2.3.4"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r["doc_id"]: r for r in queries.personal_data_spans(spark, scratch).collect()}
    assert [tuple(found[i][f"n_{k}"] for k in personal_data.KINDS) for i in range(5)] == [(2, 0, 0, 1), (0, 2, 1, 0), (0, 0, 0, 0), (0, 0, 0, 0), (0, 1, 0, 0)]
    items = {0: "email:0:11,email:13:24,phone:29:46", 1: "ip:0:8,ip:10:18,card:20:39", 2: "", 3: "", 4: "ip:0:5007"}
    assert {i: r["base_sha256"] for i, r in found.items()} == {i: hashlib.sha256(s.encode()).hexdigest() for i, s in items.items()}


def test_personal_data_learns_rare_kinds(spark):
    rng = random.Random(10)
    filler = " ".join(["plain"] * 12)
    texts = [" ".join(f"{filler} {rng.randrange(3000)} {filler}" for _ in range(4)) for _ in range(1500)]
    for i in range(0, 1500, 300):  # made-up numbers
        texts[i] += f" {filler} pay {rng.randrange(10**15, 10**16)} now"
    model = personal_data.fit_on(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    text = "pay 1234567812345678 in 2020"
    assert [(k, text[a:b]) for k, a, b in model.spans(text)] == [(2, "1234567812345678")]


def test_toxicity_grades(spark, none):
    rng = random.Random(5)
    data = [(i, " ".join(words(rng, 60, 300) + ["Vile!"] * (i % 3 + 1) * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)] + [(900, None, 0), (901, "", None)]
    frame = spark.createDataFrame(data, "doc_id long, text string, label int")
    model = toxicity.fit_toxicity(frame.where("doc_id < 300 or doc_id >= 900"))
    found = rows(toxicity.score_toxicity(frame, model), "toxic")
    assert all(found[i] == (label or 0) for i, _, label in data)
    assert toxicity.score_toxicity(none, model).count() == 0
    assert set(rows(toxicity.score_toxicity(frame, toxicity.fit_toxicity(none)), "severity").values()) == {0.0}
    docs, labels = frame.drop("label"), frame.select("doc_id", "label")
    assert {r["doc_id"] for r in toxicity.labelled_sample(docs, labels).collect()} == set(range(400)) | {900}
    assert toxicity.labelled_sample(docs, labels, 50).count() == 50


def test_toxicity_knows_rare_words(spark):
    rng = random.Random(9)
    data = [(i, " ".join(words(rng, 60, 300) + [f"vile{i // 4 % 50 * 3 + k}" for k in range(3)] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(1600)]
    frame = spark.createDataFrame(data, "doc_id long, text string, label int")
    model = toxicity.fit_toxicity(frame.where("doc_id < 1400"))
    assert len(model.words) == 150
    assert rows(toxicity.score_toxicity(frame, model), "toxic") == {i: label for i, _, label in data}


def test_quality_scores_hold_out(spark, none):
    rng = random.Random(6)
    data = [(i, " ".join(words(rng, 50)) if i % 2 else " ".join(["$$$ " + w for w in words(rng, 5)] * 9), i % 2) for i in range(600)]
    frame = spark.createDataFrame([*data, (900, None, None), (901, " ", None)], "doc_id long, text string, label int")
    stats = quality.with_statistics(frame).join(frame.select("doc_id", "label"), "doc_id")
    from pyspark.sql import functions as F

    scores = rows(quality.score_quality(stats, quality.fit_quality(stats.where("doc_id < 400"), F.col("doc_id") % 5 == 0)), "score")
    assert all((scores[i] >= 0.3) == bool(label) for i, _, label in data if i >= 400)
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 602
    unknown = quality.fit_quality(quality.with_statistics(none).selectExpr("*", "1 as label"), F.lit(False))
    assert set(rows(quality.score_quality(stats, unknown), "score").values()) == {0.5}
    raw = rows(quality.score_quality(stats, quality.fit_quality(stats.where("doc_id < 400"), F.lit(False))), "score")
    assert all((raw[i] >= 0.3) == bool(label) and 0 <= raw[i] <= 1 for i, _, label in data if i >= 400)


def test_transcripts_recover_roles(spark):
    rng = random.Random(7)
    data = []
    for i in range(120):
        user, assistant = [("User", "Assistant"), ("Q", "A")][i % 2]
        turns = [(1 + t % 2, [" ".join(words(rng, 5 if t % 2 == 0 else 60)) for _ in range(1 + t % 2)]) for t in range(4)]
        text = "\n".join(f"{(user, assistant)[role - 1]}: " + "\n".join(lines) for role, lines in turns)
        data.append((i, text, [role * 2 + (k > 0) for role, lines in turns for k, _ in enumerate(lines)]))
    frame = spark.createDataFrame([*data, (900, None, None), (901, " \n", [])], "conv_id long, text string, states array<int>")
    model = transcripts.fit_transcripts(frame.where("conv_id < 80"))
    found = {r["conv_id"]: r for r in transcripts.parse_transcripts(frame, model).collect()}
    assert all(found[i]["roles"] == ["user", "assistant"] * 2 for i in range(80, 120))
    assert found[900]["chat"] == found[901]["chat"] == ""
    assert found[81]["chat"].startswith("<|user|>\nw") and json.dumps(found[81]["chat"]).count("<|") == 4


def test_near_duplicates_of_a_template(spark):
    """Variants of one text that each differ from some others too much: chains of links must still be found."""
    rng = random.Random(11)
    base = words(rng, 100)
    texts = []
    for i in range(150):
        own = list(base)
        for at in range(i // 10 * 6, i // 10 * 6 + 5):  # neighbours in the chain differ in few places
            own[at % 100] = f"x{i // 10}"
        own[99 - i % 10] = f"y{i % 10}"
        texts.append(" ".join(own))
    sets = [runs(t) for t in texts]
    group = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            if 4 * len(x & sets[j]) >= 3 * len(x | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert rows(found, "component_id") == dict(enumerate(group))


def test_block_draws_are_exact_at_any_size():
    import numpy as np

    rng = np.random.default_rng(1)
    for quotas in (np.array([3, 0, 9]), np.array([10**12, 5, 3 * 10**12])):
        part = mixing.drawn(rng, quotas, int(quotas.sum()) // 2)
        assert part.sum() == quotas.sum() // 2 and (part >= 0).all() and (part <= quotas).all()
    mean = np.mean([mixing.drawn(rng, np.array([20, 60]), 40) for _ in range(2000)], axis=0)
    assert abs(mean[0] - 10) < 0.3
    for size in (1, 2, 17, 1000, 4097):
        assert sorted(mixing.permuted(np.arange(size), size, 5)) == list(range(size))
