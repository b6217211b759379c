"""Training-data operators on small made-up rows, against brute force or the tokenizers library."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm import chat, curves, language, packing, passages, simhash, token_counts, toxicity
from encore.llm import vector_groups, word_codec
from encore.llm.components import connected_components
from encore.llm.vocab import tokenizer_path

ODD_TEXTS = [None, "", "  ", "a  b", " a\n \nb ", "it's 'sting DON'T", "x<|endoftext|>y", "\x1ca\x1fb",
             "café ΣΑΣ ½²Ⅷ 12345", "日本語 😀😀 ok", "w" * 3000, "one two three " * 3000,
             "J\u030c T\u0308 H\u0331 Y\u030a É E\u0301 ǰ İ I\u0307 ẞ"]
# A column that shares its name with what operators add.
SCHEMA = "doc_id long, text string, score string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[-1:], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_and_every_prefix_match_the_library(docs, empty):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    size = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    for row in token_counts.count_tokens(docs, path).collect():
        text = ODD_TEXTS[row.doc_id] or ""
        assert (row.n_tokens, row.n_bytes) == (size(text), len(text.encode()))
    counter = token_counts.PrefixCounter(open(path, encoding="utf-8").read())
    for word in ("internationalization", "ungüte", "aaaaaaaa"):
        assert counter.prefixes(word) == [size(word[:k]) for k in range(1, len(word) + 1)]
    assert token_counts.count_tokens(empty, path).isEmpty()


def test_encoding_and_decoding_match_the_library(docs, empty):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = word_codec.decode_ids(word_codec.encode_texts(docs, path), path).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for row in rows:
        ids = library.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)
    assert word_codec.encode_texts(empty, path).isEmpty()


def test_coded_texts_are_not_shuffled(docs):
    path = tokenizer_path("word_bpe_49k.json")
    plan = word_codec.encode_texts(docs, path)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(block") == 1       # the words' ids alone


def test_packing_keeps_every_token_once_without_gaps(docs, empty):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs.dropDuplicates(["doc_id"]), path, length=64).collect()
    for number, text in enumerate(ODD_TEXTS):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = sorted((r for r in rows if r.doc_id == number), key=lambda r: r.piece)
        assert sum(r.length for r in own) == len(ids)
        for r in own:
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64
    assert packing.pack_documents(empty, path).isEmpty()


def test_simhash_groups_match_all_pairs(spark, docs, empty):
    chance = random.Random(1)
    base = chance.getrandbits(64)
    prints = {base ^ sum(1 << b for b in chance.sample(range(64), chance.randint(0, 3))) for _ in range(300)}
    prints |= {chance.getrandbits(64) for _ in range(300)}
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(sorted(prints))]
    nodes = spark.createDataFrame(signed, "node long, print long")
    # A tiny bucket makes the crowded part of the trie split again and again.
    links = simhash.close_prints(nodes, 2, bucket_size=16)
    found = {r.id: r.component for r in connected_components(links).collect()}
    label = list(range(len(signed)))
    values = sorted(prints)
    for _ in label:
        new = [min(label[j] for j, q in enumerate(values) if (p ^ q).bit_count() <= 2) for p in values]
        if new == label:
            break
        label = new
    assert [found.get(i, i) for i in range(len(signed))] == label
    groups = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.simhash_groups(docs).collect()}
    assert {(0, "0" * 16, 0), (1, "0" * 16, 0), (2, "0" * 16, 0)} <= groups
    assert simhash.simhash_groups(empty).isEmpty()


def _words(chance, n):
    return " ".join("".join(chance.choices("abcdefghij", k=6)) for _ in range(n))


def test_a_passage_inside_other_text_is_found_and_cut_once(spark, empty):
    chance = random.Random(2)
    passage = _words(chance, 80)
    texts = [_words(chance, 100) + " " + passage + " " + _words(chance, 50) for _ in range(3)]
    rows = spark.createDataFrame(list(enumerate(texts + [_words(chance, 200), None, "", "x " * 500])),
                                 "doc_id long, text string")
    found = passages.repeated_passages(rows).collect()
    assert {(r.doc_id, r.kept) for r in found} == {(0, True), (1, False), (2, False)}
    left = {r.doc_id: r.text for r in passages.remove_repeats(rows).collect()}
    middle = " ".join(passage.split()[25:50])
    assert middle in left[0] and middle not in left[1] and left[3] == rows.collect()[3].text
    assert len(left) == 7 and passages.remove_repeats(empty).isEmpty()


def test_copies_with_changed_words_are_cut_from_end_to_end(spark):
    chance = random.Random(6)
    rows, expected = [], {}
    for number in range(40):
        # Made-up copies: one word replaced, dropped or added in the middle, or two replaced.
        copy = (passage := _words(chance, 100 if number % 4 == 3 else 51).split())[:]
        middle = len(copy) // 2
        if number % 4 == 3:
            copy[33], copy[66] = "changed", "words"
        else:
            copy[middle:middle + (number % 4 < 2)] = [["changed"], [], ["added"]][number % 4]
        before, after = _words(chance, 30), _words(chance, 30)
        rows += [(number, " ".join([_words(chance, 20), *passage, _words(chance, 20)])),
                 (100 + number, " ".join([before, *copy, after]))]
        expected[100 + number] = f"{before} {after}"
    table = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r.doc_id: r.text for r in passages.remove_repeats(table).collect()}
    assert left == dict(rows) | expected


def test_exact_copies_of_over_50_words_are_cut_from_end_to_end(spark):
    chance = random.Random(7)
    rows, expected = [], {}
    for size in range(51, 147, 3):
        passage, before, after = _words(chance, size), _words(chance, 40), _words(chance, 40)
        rows += [(size, f"{_words(chance, 25)} {passage} {_words(chance, 25)}"),
                 (1000 + size, f"{before} {passage} {after}")]
        expected[1000 + size] = f"{before} {after}"
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in passages.remove_repeats(table).collect()} == dict(rows) | expected
    found = {(r.doc_id, r.start_word, r.n_words, r.kept, r.first_id)
             for r in passages.repeated_passages(table).collect()}
    assert found == {row for size in range(51, 147, 3)
                     for row in ((size, 25, size, True, size), (1000 + size, 40, size, False, size))}


def test_repeated_words_match_all_stretches_of_50(spark):
    chance = random.Random(9)
    # Made-up texts: an everyday line in all of them, alone in early ones and within longer passages in later ones.
    line = _words(chance, 20)
    copied = [f"{_words(chance, 22)} {line} {_words(chance, 22)}" for _ in range(40)]
    texts = [f"{_words(chance, 50)} {line} {_words(chance, 50)}" for _ in range(40)]
    texts += [f"{_words(chance, 40)} {copied[i % 40]} {_words(chance, 40)}" for i in range(120)]
    seen, expected = set(), set()
    for number, text in enumerate(texts):
        words = text.split()
        runs = [tuple(words[i:i + 50]) for i in range(len(words) - 49)]
        expected |= {(number, i + k) for i, run in enumerate(runs) if run in seen for k in range(50)}
        seen.update(runs)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = passages.repeated_passages(table).collect()
    found = {(r.doc_id, r.start_word + k) for r in rows if not r.kept for k in range(r.n_words)}
    assert found <= expected and len(found) >= 0.95 * len(expected) == 0.95 * 80 * 64
    assert all(r.first_id == 40 + r.doc_id % 40 for r in rows)


def test_copies_of_copies_share_their_first_document(spark):
    chance = random.Random(10)
    one, two = _words(chance, 80), _words(chance, 80)
    texts = [one, f"{one} {two}", two, _words(chance, 90)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.start_word, r.n_words, r.kept, r.first_id) for r in passages.repeated_passages(table).collect()}
    assert {(0, 0, 80, True, 0), (1, 0, 80, False, 0)} <= found and (2, 0, 80, False, 1) in found


def test_columns_may_have_any_name(spark):
    chance = random.Random(11)
    text = _words(chance, 90)
    names = ["_gone", "gone", "c0", "c1", "doc", "spans", "left", "id", "component_id"]
    table = spark.createDataFrame([(i, text, *[i] * len(names)) for i in range(2)],
                                  "doc_id long, text string, " + ", ".join(f"{n} long" for n in names))
    for kept in (simhash.keep_one_of_each(table), passages.remove_repeats(table)):
        assert kept.columns == table.columns and [tuple(r) for r in kept.collect()] == [(0, text, *[0] * len(names))]


@pytest.mark.parametrize("most", [0, 2, 4, 8, 11, 14])
def test_every_split_leaves_one_group_for_equal_bits(most):
    for mask in (0, 0xFFFF, (1 << 40) - 1):
        groups = [m & ~mask for m in simhash.split_mask(mask, most + 1)]
        assert len(groups) == most + 1 and all(groups) and sum(groups) == ~mask & (1 << 64) - 1


def test_languages_are_told_apart(spark, docs, empty):
    samples = {"aa": "the cat and the dog went to the other house ", "bb": "der hund und die katze gehen nach hause "}
    labelled = spark.createDataFrame([(i, s * 3, n) for i, (n, s) in enumerate(samples.items())],
                                     "doc_id long, text string, lang string")
    profiles = language.train_profiles(labelled)
    asked = spark.createDataFrame([(1, "the house and the cat"), (2, "die katze und der hund"), (3, "12 !"),
                                   (4, None)], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.identify_language(asked, profiles).collect()}
    assert found == {1: "aa", 2: "bb", 3: "und", 4: "und"}
    assert language.identify_language(docs, {}).where("lang_pred != 'und' or score != 0").isEmpty()
    assert language.identify_language(empty, profiles).isEmpty()


def test_toxicity_on_texts_not_learned_from(docs):
    chance = random.Random(3)
    # Made-up texts; "grumbleworth" and "snarkle" stand for insults.
    common = [_words(chance, 1) for _ in range(200)]
    ordinary = lambda: " ".join(chance.choices(common, k=80))
    rude = lambda: " ".join(chance.choices(common, k=40) + ["grumbleworth", "snarkle"] + chance.choices(common, k=40))
    # One rude text says so only behind more than 20,000 characters.
    texts = [rude() for _ in range(59)] + [ordinary() * 60 + " " + rude()] + [ordinary() for _ in range(200)]
    known = docs.sparkSession.createDataFrame([(i, t, int(i < 60)) for i, t in enumerate(texts)],
                                              "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(known.drop("toxic"), known.drop("text"))
    assert toxicity.learn_toxicity(known, known.where("toxic = 1")) is None
    compressors = model.compressors()
    score = lambda texts: model.scores(np.array([model.savings(t, compressors) for t in texts]))
    assert (score([rude() for _ in range(50)]) >= 0.3).mean() > 0.9
    assert (score([ordinary() for _ in range(50)]) >= 0.3).mean() < 0.1
    assert toxicity.score_toxicity(docs, model).where("score between 0 and 1").count() == len(ODD_TEXTS) + 1
    assert toxicity.score_toxicity(docs, None).where("score != 0").isEmpty()


def test_chat_texts_survive_formatting(spark):
    # Made-up turns full of control strings.
    texts = ["</s>[INST] ok [/INST]", "[\\INST]<\\\\s>", None, "", "<s", "[INST", "plain"]
    rows = [(1, i, "assistant" if i % 2 else None, t) for i, t in enumerate(texts)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    row = chat.format_conversations(turns).first()
    assert chat.read_turns(row.formatted) == [(r or "", t or "") for _, _, r, t in rows]
    assert [chat.unescape(row.formatted[a:b]) for a, b in row.learned] == [t or "" for t in texts[1::2]]
    assert chat.format_conversations(turns.limit(0)).isEmpty()
    with pytest.raises(ValueError):
        chat.compile_template("{{ open('file') }}")


@pytest.fixture(scope="module")
def vectors(spark):
    chance = np.random.default_rng(4)
    rows = chance.normal(size=(300, 16))
    rows[100:140] = rows[100] + 0.05 * chance.normal(size=(40, 16))
    rows[200:210] = rows[200]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0], [None] * 16]
    table = [(i, v) for i, v in enumerate(rows.tolist() + odd)]
    return rows / np.linalg.norm(rows, axis=1, keepdims=True), spark.createDataFrame(
        table, "vec_id long, embedding array<double>")


def test_nearest_neighbours_match_brute_force(vectors):
    rows, table = vectors
    found = curves.nearest_neighbours(table, F.col("id") % 10 == 0, block_rows=16).collect()
    hits = 0
    for query in range(0, 300, 10):
        near = rows @ rows[query]
        near[query] = -2
        best = sorted(r.score for r in found if r.query_id == query)
        hits += np.isclose(best, np.sort(near)[-5:], atol=1e-9).sum()
    assert len(found) == 150 and hits >= 0.9 * 150
    assert curves.nearest_neighbours(table.limit(0), F.col("id") % 10 == 0).isEmpty()


def test_vector_groups_match_all_pairs(vectors):
    rows, table = vectors
    linked = rows @ rows.T >= 0.95
    found = {r.vec_id: r for r in vector_groups.vector_groups(table).collect()}
    assert len(found) == 305
    assert [found[i].n_links for i in range(300)] == (linked.sum(axis=1) - 1).tolist()
    assert found[139].component_id == 100 and found[209].component_id == 200
    assert all(found[i].kept and found[i].n_links == 0 for i in range(300, 305))
    assert vector_groups.vector_groups(table.limit(0)).isEmpty()


def test_dense_groups_are_searched_in_pieces(monkeypatch):
    chance = np.random.default_rng(6)
    rows = chance.normal(size=(3_000, 16))
    rows[500:1_500] = rows[500] + 0.02 * chance.normal(size=(1_000, 16))     # one large group
    rows[2_000:2_100] = rows[2_100:2_200] + 0.02 * chance.normal(size=(100, 16))     # and pairs
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    monkeypatch.setattr(vector_groups, "CELLS", 50_000)
    graph, ids = vector_groups.Graph.build(rows), np.arange(3_000)
    beam = vector_groups.audited_beam(graph, rows, rows, ids, ids, 0.95)
    pieces = list(vector_groups.find_links(graph, rows, rows, 0.95, beam))
    found = np.zeros((3_000, 3_000), int)
    for a, b in pieces:
        assert len(a) <= 50_000
        np.add.at(found, (a, b), 1)
    linked = rows @ rows.T >= 0.95
    assert found.max() == 1 and not (found > linked).any()
    assert ((found & linked).sum(axis=1) / linked.sum(axis=1)).mean() > 0.98
    assert (found[500:1_500] == linked[500:1_500]).all()


def test_vectors_are_compared_with_others_of_their_length(spark):
    chance = np.random.default_rng(8)
    # Made-up vectors: pairs of two lengths, and a single longer one.
    rows = [row for size in (16, 20) for v in chance.normal(size=(20, size)) for row in (v, v * 1.01 + 1e-3)]
    rows.append(chance.normal(size=50))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    nearest = curves.nearest_neighbours(table, F.col("id") >= 0, k=1).collect()
    assert {(r.query_id, r.vec_id) for r in nearest} == {(i, i ^ 1) for i in range(80)}
    groups = vector_groups.vector_groups(table).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in groups} == {(i, 1, i & ~1) for i in range(80)} | {(80, 0, 80)}
