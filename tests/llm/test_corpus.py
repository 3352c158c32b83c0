"""Corpus operators against brute-force results, on small made-up rows that include odd ones."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reelhouse.llm import (
    chat, exact_dedup, jaccard_join, mixing, order_minhash, packing, quality, repeated_passages, similar_lines,
    simple8b, token_files,
)
from reelhouse.llm.tokenizing import WordTokenizer

SCHEMA = "doc_id long, text string, lang string, source string, digest string, task long, version int, probability string"
WORDS = [a + b for a in ("ba", "co", "du", "fe", "gi", "lo") for b in ("ran", "sel", "tim", "vok", "wun", "zar", "mep", "nil")]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "", "", ".", ","]) for _ in range(n))


def documents(spark, texts):
    """Rows with nulls, an empty and a very long text, a repeated row, and columns named like the operators' own."""
    odd = [(900, None), (901, ""), (None, "no id"), (902, prose(1, 20_000)), (903, "twice"), (903, "twice"), (904, " \n\t ")]
    return spark.createDataFrame([(i, t, "en", None, "x", 1, 2, "y") for i, t in [*enumerate(texts), *odd]], SCHEMA)


TEXT_OPERATORS = {
    "packing": lambda d, _: packing.pack_documents(d, tokenizer_file("byte_bpe_50k.json"), 0),
    "token files": lambda d, out: token_files.read_token_files(token_files.write_token_files(d, out, tokenizer_file("word_bpe_49k.json"), 1)),
    "exact copies": lambda d, out: exact_dedup.find_copies(d, out),
    "near-duplicates": lambda d, _: jaccard_join.near_duplicates(d),
    "fingerprints": lambda d, _: order_minhash.edited_fingerprints(d),
    "passages": lambda d, _: repeated_passages.remove_repeated_passages(d),
    "lines": lambda d, _: similar_lines.similar_lines(d),
    "mixing": lambda d, _: mixing.mix_documents(d.withColumn("tokens", mixing.token_estimate(d["text"])), ["source", "lang"], "tokens"),
}


@pytest.mark.parametrize("name", TEXT_OPERATORS)
def test_empty_tables_give_no_rows(spark, scratch, name):
    assert TEXT_OPERATORS[name](spark.createDataFrame([], SCHEMA), scratch).count() == 0


@pytest.mark.parametrize("name", [n for n in TEXT_OPERATORS if n not in ("packing", "lines")])
def test_odd_rows_give_one_row_each(spark, scratch, name):
    assert TEXT_OPERATORS[name](documents(spark, ["one text", "another"]), scratch).count() == 9


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50_000), max_size=3000))
@settings(max_examples=50, deadline=None)
def test_coded_numbers_come_back(values):
    words, offsets = simple8b.encode(np.array(values, np.uint64))
    assert simple8b.decode(words, offsets, len(values)).tolist() == values


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_encode_as_in_whole_texts(name):
    own, alphabet = WordTokenizer(tokenizer_file(name), kept_words=50), " \n\t.,'!?1aéß B中<|"

    @given(st.lists(st.text(alphabet, max_size=40), max_size=8))
    @settings(max_examples=300, deadline=None)
    def check(texts):
        expected = [e.ids for e in own.tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert [t.tolist() for t in own.encode(texts)] == expected

    check()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_next_to_signs_and_line_breaks_encode_as_in_whole_texts(name):
    own = WordTokenizer(tokenizer_file(name))
    texts = ["End.\nNext it's\nI'm rock'\nsolid &&& stop&&&\n\nNew", "Éclair, ÉCLAIR\nÜber###", "e\u0301te\u0301.\u0338 x=\u0338", "a\n b", "o-o_O\n", "µm ªº ×2"]
    for _ in range(3):
        assert [t.tolist() for t in own.encode(texts)] == [own.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_that_repeat_are_kept_before_single_ones():
    own = WordTokenizer(tokenizer_file("byte_bpe_50k.json"), kept_words=400)
    words = [a + b + c for a in "bcdfghjk" for b in "aeiou" for c in "lmnprstvwxyz"]
    own.encode(["the " + " ".join(words[:300])])
    for _ in range(2):
        own.encode(["the " + " ".join(words[300:])])
    assert all(w in own.later for w in words[300:])


def test_packed_pieces_hold_every_token_once(spark):
    docs = documents(spark, [prose(i, 40 * i) for i in range(60)])
    rows = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), 0).toPandas()
    ids = {i: t for i, t in docs.select("doc_id", "text").collect()}
    encode = WordTokenizer(tokenizer_file("byte_bpe_50k.json")).encode
    for doc, pieces in rows[rows.doc_id.notna() & (rows.doc_id != 903)].groupby("doc_id"):
        tokens, at = np.append(encode([ids[doc]])[0], 0).astype("<u4"), 0
        for p in pieces.sort_values("start").itertuples():
            assert p.start == at and zlib.crc32(tokens[at:at + p.length]) == p.ids_crc32
            at += p.length
        assert at == len(tokens)
    for _, window in rows.groupby("sequence_id"):
        window = window.sort_values("offset")
        assert window.length.sum() <= 1024 and (window.offset == window.length.cumsum() - window.length).all()


def test_exact_copies_and_clashing_digests(spark, scratch):
    rows = [(1, "a"), (2, "A"), (3, None), (4, ""), (5, "ä"), (6, "Ä"), (7, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = {1: (7, 3), 2: (7, 3), 7: (7, 3), 3: (4, 2), 4: (4, 2), 5: (5, 1), 6: (6, 1)}
    for name, digest in (("sha", exact_dedup.sha256), ("clash", lambda t: t.substr(1, 0))):
        found = exact_dedup.find_copies(docs, f"{scratch}/{name}", digest=digest).collect()
        assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in found} == expected
        assert {r["doc_id"] for r in found if r["kept"]} == {7, 4, 5, 6}


def test_state_stores_share_a_bounded_cache(spark, scratch, monkeypatch):
    start, limits = DataStreamWriter.start, []

    def noted(writer, *args, **options):
        limits.append([spark.conf.get(f"spark.sql.streaming.stateStore.rocksdb.{k}", None) for k in ("boundedMemoryUsage", "maxMemoryUsageMB")])
        return start(writer, *args, **options)

    monkeypatch.setattr(DataStreamWriter, "start", noted)
    assert exact_dedup.find_copies(documents(spark, ["one text", "one text"]), scratch).count() == 9
    assert limits == [["true", "128"]]


def test_a_later_run_remembers_earlier_documents(spark, scratch):
    for rows in ([(1, "a")], [(2, "a"), (3, "b")]):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        found = exact_dedup.find_copies(docs, scratch)
    assert {(r["doc_id"], r["keep_id"]) for r in found.collect()} == {(1, 2), (2, 2), (3, 3)}


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_match_all_pairs(spark):
    texts = []
    for i in range(30):
        words = prose(i, 120).split()
        texts += [" ".join(words[:j] + ["changed"] + words[j + 1:]) for j in range(0, 20 * (i % 4), 20)] + [" ".join(words)]
    texts += ["a b c", "A  b c", "x"]
    got = {r["doc_id"]: r for r in jaccard_join.near_duplicates(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()}
    sets = [shingles(t) for t in texts]
    for i, a in enumerate(sets):
        linked = [j for j, b in enumerate(sets) if j != i and len(a & b) >= 0.8 * len(a | b)]
        assert got[i]["n_links"] == len(linked)
        assert all(got[j]["class_id"] == got[i]["class_id"] for j in linked)
        assert got[i]["class_id"] == min([i, *linked]) or linked


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 8)
    words = prose(3, 200).split()
    texts = [" ".join(words[:j] + ["changed"] + words[j + 1:]) for j in range(60)]
    rows = jaccard_join.near_duplicates(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()
    assert {(r["class_id"], r["n_links"]) for r in rows} == {(0, 59)}


def test_mix_meets_all_targets(spark):
    rows = [(i, s, k, 10 + i % 7) for i, (s, k) in enumerate((s, k) for s in "abc" for k in "xy" for _ in range(50 if s == "a" else 20))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, tokens long")
    targets = {"source": {"a": 0.2, "b": 0.3, "c": 0.5}, "lang": {"x": 0.6, "y": 0.4}}
    table = spark.createDataFrame([(d, v, p) for d, t in targets.items() for v, p in t.items()], "dimension string, value string, share double")
    mixed = mixing.mix_documents(docs, ["source", "lang"], "tokens", table).toPandas()
    weight = mixed.tokens * mixed.probability
    for d, shares in targets.items():
        assert (weight.groupby(mixed[d]).sum() / weight.sum()).to_dict() == pytest.approx(shares, abs=1e-5)
    assert mixed.probability.max() == pytest.approx(1)


def test_tiny_cells_do_not_shrink_the_mix(spark):
    rows = [(i, s, k, 1000) for i, (s, k) in enumerate((s, k) for s, n in (("a", 300), ("b", 100)) for k in "xy" for _ in range(n))]
    docs = spark.createDataFrame([*rows, (5000, "new", "x", 7), (5001, None, None, 3)], "doc_id long, source string, lang string, tokens long")
    mixed = mixing.mix_documents(docs, ["source", "lang"], "tokens").toPandas()
    weight = mixed.tokens * mixed.probability
    assert weight.sum() / mixed.tokens.sum() == pytest.approx(mixing.SHARE, abs=1e-5)
    assert mixed[mixed.doc_id >= 5000].sampled.all()
    assert weight[mixed.source == "b"].sum() / weight[mixed.source == "a"].sum() == pytest.approx((1 / 3) ** mixing.LEANING, abs=1e-4)


def test_only_maximal_conversations_are_rendered(spark):
    # Made-up chat turns: 1 and 2 are snapshots of 3, 4 equals 3, 5 differs in its first turn, 6 has nulls.
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    logs = {1: talk[:1], 2: talk[:2], 3: talk, 4: talk, 5: [("user", "ho"), talk[1]], 6: [(None, None)]}
    rows = [(c, n, r, t) for c, turns in logs.items() for n, (r, t) in enumerate(turns)] + [(3, 0, "user", "hi"), (None, 0, "user", "hi")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = {r["conv_id"]: r["text"] for r in chat.render(chat.maximal_conversations(df)).collect()}
    assert set(out) == {3, 5, 6}
    assert out[3] == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\nbye<|end|>\n"
    assert chat.render(chat.maximal_conversations(df.limit(0))).count() == 0


def test_held_out_labels_are_predicted(spark, medium):
    scored = quality.document_quality(spark, medium).join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id").where("held_out")
    assert scored.where("predicted = quality").count() >= 0.95 * scored.count() > 0


def test_scores_without_labels_or_texts(spark):
    docs = documents(spark, ["some text"])
    score = quality.quality_score(spark, quality.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int")))
    assert {r[0] for r in docs.select(score("text")).collect()} == {0.5}


def test_fingerprints_follow_the_order_of_text(spark):
    a, b = prose(1, 300), prose(2, 300)
    rows = [(1, f"{a} {b}"), (2, f"{b} {a}"), (3, f"{a} {b} more"), (4, f"{a} {b}")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("f", order_minhash.fingerprint(order_minhash.F.col("text")))
    first = df.where("doc_id = 1").selectExpr("f as g")
    near = {r[0]: r[1] for r in df.join(first, how="cross").select("doc_id", order_minhash.likeness(df["f"], first["g"])).collect()}
    assert near[4] == 1 and near[3] > 0.8 > near[2]
    edited = {r["doc_id"]: r for r in order_minhash.edited_fingerprints(df.select("doc_id", "text")).collect()}
    for (i, t), (_, following) in zip(rows, rows[1:] + rows[:1]):
        changed = t[:len(t) - len(t) // 2] + following[:len(t) // 2]
        assert edited[i]["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest()


def test_fingerprints_weigh_all_of_a_long_text(spark):
    rows = []
    for i in range(60):
        words, r = prose(i, 3000).split(), random.Random(i)
        changed = list(words)
        for j in r.sample(range(3000), 60):
            changed[j] = "changed"
        rows.append((" ".join(words), " ".join(changed)))
    both = spark.createDataFrame(rows, "a string, b string").select(*[order_minhash.fingerprint(order_minhash.F.col(c)).alias(c) for c in "ab"])
    near = [r[0] for r in both.select(order_minhash.likeness(both["a"], both["b"])).collect()]
    # Each changed word changes three k-mers, and both minima of a sketch must be shared.
    assert np.mean(near) == pytest.approx(((1 - 0.06) / (1 + 0.06)) ** 2, abs=0.03)
    assert np.std(near) < 0.07


def test_tables_are_fingerprinted_by_spark_alone(spark):
    # Texts made up for the test: none, short, repeated k-mers, no spaces, long words, signs beyond 16 bits.
    texts = ["", " ", "a", "a b", "a b c d", "x y z " * 50, "the cat sat on the cat sat on it " * 9, "中" * 100 + " 😀" * 40, "q" * 33 + " " + "r" * 32, None]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    found = order_minhash.edited_fingerprints(docs)
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r["doc_id"]: r["fingerprint"] for r in found.collect()} == {i: order_minhash.text_fingerprint(t or "") for i, t in enumerate(texts)}


def test_shared_passages_go_but_for_the_first(spark):
    passage = " ".join(f"Sentence {i} has a few words." for i in range(10))
    texts = [f"Own start here. {passage} Own end.", f"Other start. {passage} Other end. Sentence 1 has a few words.", "Clean. Short."]
    out = {r["doc_id"]: r for r in repeated_passages.remove_repeated_passages(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()}
    assert [out[i]["text"] for i in (0, 2)] == [texts[0], texts[2]]
    assert out[1]["text"] == "Other start. Other end. Sentence 1 has a few words."
    (span,) = out[1]["removed"]
    assert texts[1][span["start"]:span["end"]].strip() == passage


def test_floors_of_one_remove_every_repeated_unit(spark):
    texts = ["one two.\nthree four five.", "one two.\nsix seven.", None, "", "ONE  two.\nthree four five."]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    out = {r["doc_id"]: r["text"] for r in repeated_passages.remove_repeated_passages(docs, 1, 1).collect()}
    assert out == {0: texts[0], 1: "six seven.", 2: "", 3: "", 4: ""}
    assert {r["text"] for r in repeated_passages.remove_repeated_passages(docs).collect()} == {t or "" for t in texts}


def test_frequent_and_rare_passages_go_alike(spark, small, monkeypatch):
    def removed():
        return {(r["doc_id"], r["text"]) for r in repeated_passages.documents_without_repeats(spark, small).collect()}

    by_default = removed()
    monkeypatch.setattr(repeated_passages, "FREQUENT", 1)  # none is frequent
    assert removed() == by_default


def test_passages_cut_inside_sentences_go(spark):
    sentences = [" ".join(prose(100 + i, 20).replace(".", "").split()) + "." for i in range(200)]
    passages = [" ".join(sentences[i:i + 5]).split()[7:67] for i in range(0, 200, 5)]
    texts = [f"{prose(1000 + i, 30)} {' '.join(p)} {prose(2000 + i, 30)}" for i, p in enumerate(passages * 2)]
    rows = repeated_passages.remove_repeated_passages(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()
    out = {r["doc_id"]: r for r in rows}
    assert all(out[i]["text"] == texts[i] for i in range(40))
    assert sum(bool(out[i]["removed"]) for i in range(40, 80)) >= 36


def test_whole_lines_that_recur_go(spark):
    line, short = "All rights to this made up notice are reserved.", "Read more here."
    texts = [f"{prose(i, 30)}\n{line}\n{short}\n{prose(50 + i, 30)}" for i in range(4)]
    rows = repeated_passages.remove_repeated_passages(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == {i: t.replace(line + "\n", "") if i else t for i, t in enumerate(texts)}


def test_a_word_said_over_and_over_is_kept_once():
    for word in WORDS:
        text = " ".join([word] * 60)
        found, seen = repeated_passages.digests(text), set()
        later = [n for n, d in found if d in seen or seen.add(d)]
        left = sum(b - a for a, b in repeated_passages.repeated_spans(text, later))
        assert left <= len(text) - len(word) * repeated_passages.KNOWN_BY


def test_single_words_that_recur_are_no_passage(spark):
    # Made-up shouting, where every word looks like a sentence.
    texts = ["!! ".join(random.Random(i).choices(WORDS[:20], k=300)) for i in range(20)]
    rows = repeated_passages.remove_repeated_passages(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == dict(enumerate(texts))


def test_similar_lines_match_all_pairs(spark):
    r, texts = random.Random(5), []
    for i in range(12):
        line = prose(i, 25).split()
        for _ in range(4):
            changed = list(line)
            for j in r.sample(range(25), r.randrange(6)):
                changed[j] = r.choice(WORDS)
            texts.append("\n".join([" ".join(changed), "", "a b"]))
    got = {(g["doc_id"], g["line_no"]): g["like"] for g in similar_lines.similar_lines(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()}
    seen, expected = [], {}
    for d, t in enumerate(texts):
        for n, line in enumerate(t.split("\n")):
            words = set(line.split())
            if not words:
                continue
            if line in [s for s, _ in seen]:
                expected[d, n] = "same"
                continue
            if any(len(words & w) >= 0.8 * len(words | w) for _, w in seen):
                expected[d, n] = "similar"
            seen.append((line, words))
    assert got == expected


def test_few_lines_are_shuffled_for_a_join_with_few_ids(spark):
    """The word sets of all other lines stay out of the join's shuffle, however large its other side is."""
    ids = spark.range(0, 100_000, 500)
    left = {r["id"] for r in similar_lines._narrowed(spark.range(-50_000, 100_000).withColumn("words", F.lit("x")), ids).collect()}
    assert set(range(0, 100_000, 500)) <= left and len(left) < 220


def test_words_part_at_any_white_space(spark):
    rows = spark.createDataFrame([("a b c d e f",), ("A\tb\fc\vd\r e  F\r",)], "line string")
    spaced, odd = (r[0] for r in rows.select(similar_lines.word_hashes(F.col("line"))).collect())
    assert spaced == odd and len(odd) == 6


def test_a_text_is_scored_by_itself():
    """Neighbours in a batch change nothing, not even with NUL characters; the vote equals one counted by hand."""
    r = random.Random(1)
    good, bad = [prose(i, 60) + "." for i in range(40)], ["".join(r.choice("xqzj wk!") for _ in range(300)) for _ in range(40)]
    counts, labels = quality.term_counts(good + bad), np.repeat([1.0, 0.0], 40)
    model = quality.NeighbourModel.fit([counts[:30], counts[30:]], labels, np.ones(quality.TERMS, np.float32))
    texts = ["", None, "a\0b\0\0c\0", prose(77, 50), "\0", "WHY? " * 20, bad[3][::-1], prose(5, 20_000)]
    alone = [model.score([t])[0] for t in texts]
    assert np.allclose(model.score(texts), alone, atol=1e-6) and np.allclose(model.score(texts[::-1]), alone[::-1], atol=1e-6)
    assert (quality.term_counts(texts) == np.concatenate([quality.term_counts([t]) for t in texts])).all()
    for t, s in zip(texts, alone):
        near = np.round(model.latent(quality.term_counts([t]))[0] @ model.vectors.T, 5)
        votes = [(max(n, 1e-6), c) for n, c in zip(near, labels) if n >= sorted(near)[-quality.NEIGHBOURS]]
        assert s == pytest.approx(sum(n * c for n, c in votes) / sum(n for n, _ in votes), abs=1e-4)


def test_words_tell_texts_of_one_shape_apart():
    shape = quality.term_counts(["the cat sat down", "xqz jkw vvq zzzz"])
    assert (shape[0, :quality.PATTERNS] == shape[1, :quality.PATTERNS]).all() and (shape[0] != shape[1]).any()


def test_fingerprints_of_texts_without_spaces():
    r = random.Random(3)
    text = "".join(chr(r.randrange(0x4E00, 0x9000)) for _ in range(3000))
    lines = "\n".join(prose(4, 3000).split())
    for whole, changed in ((text, text[:1500] + "x" + text[1501:]), (lines, lines.replace("\n", " ", 5))):
        a, b = (order_minhash.text_fingerprint(t) for t in (whole, changed))
        assert np.mean([a[i:i + 8] == b[i:i + 8] for i in range(0, len(a), 8)]) > 0.9


def test_blank_lines_of_windows_texts_stay(spark):
    rows = [(i, "one line of text\r\n\r\n\t\r\n\r\nend %d" % i) for i in range(3)]
    gone = similar_lines.similar_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(g["doc_id"], g["line_no"]) for g in gone} == {(1, 0), (2, 0)}


def test_one_of_equal_texts_stays_over_runs(spark, scratch):
    for _ in range(2):
        found = exact_dedup.find_copies(spark.createDataFrame([(1, "same")], "doc_id long, text string"), scratch)
    assert sorted(r["kept"] for r in found.collect()) == [False, True]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_special_strings_encode_as_the_library_does(name):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file(name))
    texts = ["a<|endoftext|>b", "plain text", " <|endoftext|>", "<|startoftext|> x", "<|end"]
    assert [t.tolist() for t in WordTokenizer(tokenizer_file(name)).encode(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_hashes_of_word_runs_depend_on_words_and_their_order():
    from reelhouse.llm.spans import shingle_hashes

    texts = ["a b c d", "b a c d", "A  b\tc", "", None, "x" * 9000, "x" * 8999 + "y", "c a b c"]
    found = dict(zip(range(len(texts)), np.split(*(lambda h, n: (h, np.cumsum(n)[:-1]))(*shingle_hashes(texts, 3)))))
    runs = set()
    for i, t in enumerate(texts):
        w = (t or "").lower().split()
        expected = [" ".join(w[j:j + 3]) for j in range(max(1, len(w) - 2))] if w else []
        assert len(found[i]) == len(expected)
        runs |= {(e, int(h)) for e, h in zip(expected, found[i])}
    assert len(runs) == len({e for e, _ in runs}) == len({h for _, h in runs})
