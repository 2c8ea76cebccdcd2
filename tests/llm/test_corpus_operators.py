"""Corpus operators on small made-up rows, beside plain Python versions of their rules."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from almanac.llm import chat, components, language, lines, mixing, packing, passages, personal, personal_patterns, pipeline_stages, segmentation, simhash, sketches, tokens, topk

LONG = " ".join(f"word{i % 977}x{i % 13}" for i in range(9000))
PASSAGE = " ".join(f"shared{i}" for i in range(60))
# Made-up texts: nulls, empty and blank ones, copies, a shared passage and a very long text.
TEXTS = [
    None,
    "",
    " \n\t ",
    "One short line.",
    "One short line.",
    f"the start of a text {PASSAGE} and its end",
    f"{PASSAGE} again, then other words\nOne more line of several words\nlast",
    "One more line of several words\nlast\nOne more line of several words",
    LONG,
    LONG + " tail",
    "12345 +- 678",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en" if i % 2 else None, ("a", "b", None)[i % 3], 7, 8) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, start int, score int")


@pytest.fixture(scope="module")
def empty(documents):
    return documents.where("doc_id < 0")


def test_pieces_hold_every_token_once_and_fill_sequences_without_gaps(documents, empty):
    rows = packing.pack_texts(documents).orderBy("sequence_id", "offset").collect()
    tokenizer = Tokenizer.from_file(tokens.tokenizer_file("word_bpe_49k.json"))
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in enumerate(TEXTS)}
    held, end = {}, {}
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        assert r.offset == end.get(r.sequence_id, 0) and r.offset + r.length <= packing.SEQUENCE_LENGTH
        end[r.sequence_id] = r.offset + r.length
        held[r.doc_id] = held.get(r.doc_id, 0) + r.length
    assert held == {i: len(x) for i, x in ids.items()}
    assert packing.pack_texts(empty).count() == 0


def test_slots_place_every_piece_of_the_histogram():
    histogram = {1: 5000, 7: 311, 900: 40, 1200: 33, 2048: 3}
    slots = packing.packing_slots(histogram, 2048)
    key = slots[:, 0] * (1 << 44) + slots[:, 1]
    used = {}
    for size, n in histogram.items():
        for rank in range(n):
            _, first, sequence, offset, each = slots[np.searchsorted(key, size * (1 << 44) + rank, "right") - 1]
            turn, nth = divmod(rank - first, each)
            used.setdefault(sequence + turn, []).append((offset + nth * size, size))
    for places in used.values():
        at = 0
        for offset, size in sorted(places):
            assert offset == at
            at += size
        assert at <= 2048


def test_personal_data_keeps_fixed_forms_and_finds_others(spark):
    # Made-up addresses and numbers.
    texts = [None, "", "mail a.b@example.com or c@d.example.org.", "at 10.0.0.1, 300.1.1.1 and " + "9" * 5000, "card 4111 1111 1111 1111, call +1 (555) 555-0100 now"]
    rows = spark.createDataFrame(list(enumerate(texts * 3)), "doc_id long, text string")
    found = {r.doc_id: r for r in personal.find_personal(rows, personal.fit(rows)).collect()}
    assert len(found) == len(texts) * 3
    named = lambda i: [(s.kind, texts[i][s.start : s.end]) for s in found[i].base]
    assert found[0].base == found[1].base == []
    assert named(2) == [("email", "a.b@example.com"), ("email", "c@d.example.org")]
    assert named(3) == [("ip", "10.0.0.1")]
    assert named(4) == [("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100")]
    assert all(set(r.base) <= set(r.spans) for r in found.values())
    assert personal_patterns.luhn("4111111111111111") and not personal_patterns.luhn("4111111111111112")


def test_rare_personal_data_is_learnt_among_many_other_numbers(spark):
    # Made-up numbers: a few phones and cards among thousands of years, prices and versions.
    digits = "4000{:011d}".format
    cards = [next(c for c in (digits(i * 7919) + str(d) for d in range(10)) if personal_patterns.luhn(c)) for i in range(1, 13)]
    texts = [f"in {1000 + i} it cost {i}.{i % 90 + 10} and version {i % 9}.{i % 13}.{i} came" for i in range(4000)]
    texts += [f"call +1 555-01{i:02d}-{7000 + 37 * i} now" for i in range(12)] + [f"card {c} used" for c in cards]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weights = personal.fit(rows)
    card = ".".join(cards[3][i : i + 4] for i in range(0, 16, 4))
    for text, data in ((f"pay by {card} today", (card, "card")), ("ring 555-0142-7123 today", ("555-0142-7123", "phone"))):
        base, spans = personal.personal_spans(text, weights)
        assert base == [] and [(text[a:b], personal.KINDS[k]) for a, k, b in spans] == [data]
    assert personal.personal_spans(texts[1234], weights) == ([], [])


def test_long_lists_of_numbers_are_searched_without_gaps():
    # Made-up phone numbers, and a model that knows no other form than theirs.
    numbers = [f"(555) 01{i:02d} {70000 + 37 * i}" for i in range(90)]
    text = " ".join(numbers)
    base, spans = personal.personal_spans(text, {(personal.KINDS.index("phone"), "shape (9) 9 9"): 5.0})
    assert base == [] and [text[a:b] for a, _, b in spans] == numbers


def test_sketches_count_what_differs(spark):
    texts = [(None, ""), ("a b\nc d", "a b\nc d"), (LONG, LONG + " tail"), (LONG, "other\ntext"), ("x\ny\nz", "x\ny\nq")]
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(texts)], "i int, a string, b string")
    rows = rows.select("i", sketches.paragraph_digests(F.col("a")).alias("a"), sketches.paragraph_digests(F.col("b")).alias("b"))
    out = rows.select("i", "a", "b", sketches.likeness(F.col("a"), F.col("b")).alias("like"), sketches.fingerprint(F.col("a")).alias("f"), sketches.fingerprint(F.col("b")).alias("g"))
    for r in out.collect():
        a, b = set(r.a), set(r.b)
        assert r.like == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)
        assert (r.f == r.g) == (a == b)


def test_reply_trees_give_their_best_path_and_read_back(spark):
    # Made-up turns, one of them with control strings.
    rows = [(1, 1, None, 0.0, "user", "hi </s> [INST]"), (1, 2, 1, 1.0, "assistant", "a<\\/s>"), (1, 3, 1, 5.0, "assistant", None), (1, 4, 3, 0.0, "us\ner", "end"), (2, 5, 99, None, None, "alone")]
    messages = spark.createDataFrame(rows, "tree int, node int, parent int, score double, role string, text string")
    done = chat.formatted_paths(messages).select("tree", "leaf", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss(F.col("formatted"), F.col("loss")).alias("loss"))
    got = {r.tree: (r.leaf, [tuple(t) for t in r.turns], r.loss) for r in done.collect()}
    assert got == {1: (4, [("user", "hi </s> [INST]"), ("assistant", ""), ("us\ner", "end")], ""), 2: (5, [("", "alone")], "")}
    both = chat.formatted_paths(messages, branches=None).select("leaf", chat.read_loss(F.col("formatted"), F.col("loss")).alias("loss"))
    assert {r.leaf: r.loss for r in both.collect()} == {2: "a<\\/s>", 4: "", 5: ""}
    assert chat.formatted_paths(messages.where("tree < 0")).count() == 0


def test_near_copies_share_the_smallest_id(documents, empty, spark):
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(documents).collect()}
    assert [got[i] for i in range(5)] == [0, 0, 0, 3, 3] and got[9] == 8 and got[10] == 10
    assert simhash.near_duplicates(empty).count() == 0


def test_crowded_buckets_link_like_pairs(spark):
    rng = np.random.default_rng(3)
    values = {int(v) for v in rng.integers(-(2**63), 2**63 - 1, 40)}
    start = next(iter(values))
    values |= {start ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 60, (300, 2))}
    distinct = spark.createDataFrame([(v,) for v in sorted(values)], "simhash long")
    roots = {r.node: r.root for r in components.connected(simhash.near_links(distinct)).collect()}
    near = lambda a, b: (a ^ b).bit_count() <= 2 if (a ^ b) >= 0 else ((a ^ b) + (1 << 64)).bit_count() <= 2
    for a in values:
        for b in values:
            if a < b and near(a, b):
                assert roots[a] == roots[b]
    assert len(set(roots.values())) == 1


def test_later_line_runs_go(documents, empty):
    got = {r.doc_id: r.text for r in lines.without_repeated_lines(documents).collect()}
    assert got[0] is None and got[1] == "" and got[3] == TEXTS[3] and got[4] == "" and got[5] == TEXTS[5]
    assert got[6] == TEXTS[6] and got[7] == ""
    assert lines.without_repeated_lines(empty).count() == 0


def test_later_copies_of_short_lines_go(spark):
    texts = ["All rights reserved.\nfirst text", "second text\n All rights reserved. \nEnd.", "End.\nthird text\nEnd."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.lines_removed) for r in lines.without_repeated_lines(rows).collect()}
    assert got == {0: (texts[0], 0), 1: ("second text\nEnd.", 1), 2: ("third text", 2)}


@pytest.mark.parametrize("run_words", [1, 5])
def test_repeated_runs_of_several_lines_are_found_like_one_by_one(spark, run_words):
    rng = np.random.default_rng(5)
    pool = ["a", "b", "c d", "a b", "x y z", "one two three four five", "p q r s t u", "", "  "]
    texts = ["\n".join(rng.choice(pool, rng.integers(0, 12))) for _ in range(200)]
    seen, expected = set(), {}
    for doc_id, text in enumerate(texts):
        held = [(i, x.strip()) for i, x in enumerate(text.split("\n")) if x.strip()]
        doomed = set()
        for start in range(len(held)):
            for end in range(start + 1, len(held) + 1):
                run = tuple(x for _, x in held[start:end])
                if len(" ".join(run).split()) >= run_words:
                    if run in seen:
                        doomed |= {i for i, _ in held[start:end]}
                    seen.add(run)
        if doomed:
            expected[doc_id] = sorted(doomed)
    found = lines.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), run_words)
    assert {r.doc_id: r.lines for r in found.collect()} == expected


def test_deleted_runs_of_many_lines_are_told_with_their_first_copy(spark):
    first = [f"line {i} of the first text" for i in range(13)]
    texts = [first, ["own start", *first[2:12], "own end"], ["", *first, "own end"], ["other", "lines"]]
    rows = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: [tuple(run) for run in r.runs_removed] for r in lines.without_repeated_lines(rows).collect()}
    assert got == {0: [], 1: [(1, 10, 0, 2)], 2: [(1, 13, 0, 0), (14, 1, 1, 11)], 3: []}


@pytest.mark.parametrize("run_words", [1, 5])
def test_deleted_runs_equal_their_first_copies_and_hold_all_deleted_lines(spark, run_words):
    rng = np.random.default_rng(6)
    texts = ["\n".join(rng.choice(["a", "b", "c d", "x y z", ""], rng.integers(0, 15))) for _ in range(100)]
    held = [[(i, x) for i, x in enumerate(t.split("\n")) if x] for t in texts]
    for r in lines.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), run_words).collect():
        told = []
        for line, length, first_doc, first_nth in r.runs:
            nth = [i for i, _ in held[r.doc_id]].index(line)
            run = held[r.doc_id][nth : nth + length]
            assert (first_doc, first_nth) < (r.doc_id, nth)
            assert [x for _, x in run] == [x for _, x in held[first_doc][first_nth : first_nth + length]]
            told += [i for i, _ in run]
        assert told == r.lines


def test_words_in_earlier_windows_go(documents, empty):
    seen = set()
    got = {r.doc_id: r for r in passages.factored(documents).collect()}
    for i, text in enumerate(TEXTS):
        words = (text or "").split()
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_sha256) == (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert passages.factored(empty).count() == 0


def test_long_words_count_all_their_segmentations():
    vocabulary = segmentation.Vocabulary.shared(tokens.tokenizer_file("piece_bpe_32k.model"))
    probability = np.random.default_rng(5).dirichlet(np.ones(len(vocabulary.pieces)), 2).T
    words = ["garden", "thehouseandthegarden" * 9, "\u16a0" * 150]
    lattice, scaled = vocabulary.lattice(words), vocabulary.scaled(probability)
    found = dict(zip(vocabulary.pieces, probability, strict=True))
    for word, got in zip(words, lattice.log_probability(scaled), strict=True):
        marked = segmentation.WORD_START + word
        sums = [np.zeros(2)]
        for end in range(1, len(marked) + 1):
            ways = [sums[end - 1] + np.log(segmentation.UNKNOWN)]
            ways += [sums[i] + np.log(found[marked[i:end]]) for i in range(max(0, end - 40), end) if marked[i:end] in found]
            sums.append(np.logaddexp.reduce(ways))
        assert got == pytest.approx(sums[-1])
    alpha, factor = lattice.forward(scaled)
    whole = lattice.backward(scaled, factor)[lattice.first]
    assert whole == pytest.approx(alpha[lattice.last])


def test_language_of_held_out_texts(spark):
    # Made-up sentences in two languages.
    said = {"en": "the house and the garden are green with trees", "de": "das haus und der garten sind voller schöner bäume"}
    rows = [(i, said[k], k) for i, k in enumerate(["en", "de"] * 20)] + [(90, None, "en"), (91, "123 !?", None), (92, "", "de")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(table, tokens.tokenizer_file("piece_bpe_32k.model"))
    new = spark.createDataFrame([(1, "the green trees"), (2, "schöner garten und haus"), (3, None), (4, "99"), (5, "x" * 100_000)], "doc_id long, text string")
    got = {r.doc_id: r.g for r in new.select("doc_id", language.guess("text", model).alias("g")).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert all(0 <= g.score <= 1 for g in got.values())
    unlearnt = language.fit(table.where("lang is null"), tokens.tokenizer_file("piece_bpe_32k.model"))
    assert {r.g.lang_pred for r in new.select(language.guess("text", unlearnt).alias("g")).collect()} == {"und"}


def test_flow_moves_earlier_routes_before_repeating():
    members = {"a": ["A"], "ab": ["A", "B"]}
    assert mixing.route({"a": 10, "ab": 10}, members, {"A": 10.0, "B": 10.0}) == {"a": 10, "ab": 10}
    assert mixing.route({"a": 10, "ab": 10}, members, {"A": 5.0, "B": 28.0}) == {"a": 5, "ab": 28}


def test_mix_comes_near_targets(documents, empty):
    rows = mixing.mix_by_source(documents).collect()
    assert len(rows) == len(TEXTS) and all(0 <= r.copies <= 3 for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size and own[0].target <= 3 * own[0].source_size
    assert sorted(rows, key=str) == sorted(mixing.mix_by_source(documents).collect(), key=str)
    assert mixing.mix_by_source(empty).count() == 0


def test_sources_of_many_texts_reach_their_targets(spark):
    draw = random.Random(6)
    texts = [(i, draw.choice("aaaaab"), " ".join(["w"] * draw.randrange(1, 40))) for i in range(600)] + [(900, None, "w w")]
    rows = mixing.mix_by_source(spark.createDataFrame(texts, "doc_id long, source string, text string")).collect()
    sizes = {s: sum(r["size"] for r in rows if r.source == s) for s in ("a", "b", None)}
    # Shares by weight would be 5, 2 and 1 eighths; the null source stops at three times its size.
    left = sum(sizes.values()) - 3 * sizes[None]
    expected = {"a": left * 5 / 7, "b": left * 2 / 7, None: 3 * sizes[None]}
    for source, target in expected.items():
        own = [r for r in rows if r.source == source]
        assert own[0].target == pytest.approx(target)
        assert sum(r["size"] * r.copies for r in own) == pytest.approx(target, rel=0.01)


def test_top_products_equal_a_full_search(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 24)).astype("float32")
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (420, [float("nan")] * 24), (440, [None] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("vec_id", topk.whole_steps(F.col("embedding")).alias("vector")).where("vector is not null")
    got = {}
    for r in topk.search(table.where("vec_id % 20 = 0"), table).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(64 * vectors.astype(float))
    for i in range(0, 300, 20):
        score = whole @ whole[i]
        best = [int(j) for j in np.lexsort((np.arange(300), -score)) if j != i][:20]
        assert got[i] == [(j, int(score[j])) for j in best]
    assert len(got) == 15


@pytest.mark.parametrize("stage", [pipeline_stages.readable, pipeline_stages.without_repeated_lines, pipeline_stages.without_near_copies, pipeline_stages.mixed])
def test_stages_keep_columns(documents, empty, stage):
    assert stage(documents).columns == documents.columns and stage(documents).count() > 0
    assert stage(empty).count() == 0


def test_filters_on_cut_texts_cut_them_once(documents):
    plan = pipeline_stages.without_repeated_lines(documents)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_mixing_starts_no_python_workers(documents, monkeypatch):
    def refuse(*args):
        raise AssertionError("rows go through Python workers")

    sources = {r.doc_id for r in documents.collect()}
    monkeypatch.setattr(SparkContext, "parallelize", refuse)
    assert {r.doc_id for r in pipeline_stages.mixed(documents).collect()} <= sources


def test_unlabelled_documents_with_letters_are_readable(documents):
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in pipeline_stages.readable(unlabelled).collect()} == set(range(3, 10))


def test_near_copies_keep_one_row_of_an_id_and_rows_without_one(spark):
    rows = [("a b c d", 1), ("a b c d", 1), ("a b c d", 2), ("other words here", 3), ("x y z", None), ("x y z", None)]
    kept = pipeline_stages.without_near_copies(spark.createDataFrame(rows, "text string, doc_id long"))
    assert sorted(map(tuple, kept.collect())) == sorted([rows[0], *rows[3:]])


def test_repeated_and_missing_ids_keep_their_rows(spark):
    rows = [("a b c", 1, "s"), ("a b c", 1, "s"), ("d e", 1, "t"), ("f g h i", 2, "t"), ("no id", None, "s"), ("no id", None, None)]
    table = spark.createDataFrame(rows, "text string, doc_id long, source string")
    assert mixing.mix_by_source(table).count() == 4
    assert [r.text for r in pipeline_stages.mixed(table).where("doc_id is null").collect()] == ["no id", "no id"]
    pieces = pipeline_stages.packed(table).collect()
    assert sorted(str(p.doc_id) for p in pieces) == ["1", "1", "1", "2", "None", "None"]
    assert len({(p.sequence_id, p.offset) for p in pieces}) == 6


def test_a_clashing_column_is_replaced(documents):
    named = documents.withColumn("lines_removed", F.lit("old"))
    cut = lines.without_repeated_lines(named)
    assert cut.columns.count("lines_removed") == 1 and cut.schema["lines_removed"].dataType.typeName() == "integer"
    assert cut.count() == len(TEXTS)


def test_ids_equal_the_tokenizers_own_for_capitals_accents_and_marks():
    draw = random.Random(3)
    texts = ["BİRLİĞİ, ve İ.", "Straße. ÉCOLE, étude..", "日本語. 한국어, don't", "", " \n a.\tb,\r\n"]
    texts += ["".join(draw.choice("abİıßÉ.,'9 \n\t-ΣσΐĲ日각") for _ in range(draw.randrange(30))) for _ in range(5000)]
    encoder = tokens.WordEncoder(tokens.tokenizer_file("word_bpe_49k.json"))
    encoder.word_ids.most = 300  # so that words are pushed out and come back
    own = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [i for i, (a, b) in enumerate(zip(encoder.encode(texts), own, strict=True)) if a != np.array(b.ids, "<u4").tobytes()] == []


def test_passages_that_repeat_inside_a_text_and_end_anywhere(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    texts = ["same " * 70, "a b c " * 30, "same " * 25]
    for _ in range(40):
        parts = []
        for _ in range(draw.randrange(1, 5)):
            start = draw.randrange(350)
            parts += words[start : start + draw.randrange(5, 50)] + [f"x{draw.randrange(9999)}"] * draw.randrange(3)
        texts.append(" ".join(parts))
    got = {r.doc_id: r for r in passages.factored(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    seen = set()
    for i, text in enumerate(texts):
        own, gone = text.split(), set()
        for at in range(len(own) - 19):
            window = tuple(own[at : at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        assert got[i].n_removed == len(gone)
        assert {k for start, length in got[i].factors for k in range(start, start + length)} == gone


def test_token_ids_do_not_depend_on_the_cache(spark):
    texts = [" ".join(f"word{i * k % 97}" for i in range(60)) for k in range(1, 40)]  # made up for the test
    documents = spark.createDataFrame([*enumerate(texts), (99, None), (100, "")], "doc_id long, text string")
    path = tokens.tokenizer_file("word_bpe_49k.json")
    large, small = (sorted(map(tuple, packing.token_pieces(documents, path, cache_bytes=n).collect())) for n in (1 << 20, 6_400))
    assert large == small and len(large) == len(texts) + 2
