"""The other corpus operators against brute force, reference libraries and exact round trips."""

import itertools
import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from corpus_pipeline import one_of_each_group, without_repeats
from tarifflow.llm.chat import conversation_trees, escape, read_trees, unescape
from tarifflow.llm.components import connected_components
from tarifflow.llm.edit_fingerprints import edit_links, fingerprint, fingerprints
from tarifflow.llm.language_id import identify_language, train_language_model
from tarifflow.llm.mixing import mix_sources
from tarifflow.llm.neighbours import nearest_neighbours
from tarifflow.llm.pieces import load_pieces
from tarifflow.llm.simhash import masks, near_duplicates
from tarifflow.llm.toxicity import drop_toxic, train_toxicity


def _text(rng: random.Random, words: int, vocabulary: str = "alpha beta gamma delta epsilon zeta eta theta iota kappa") -> str:
    return " ".join(rng.choice(vocabulary.split()) + str(rng.randint(0, 99)) for _ in range(words))


def test_any_three_bits_lie_outside_a_mask():
    made = masks(3)
    for bits in itertools.combinations(range(64), 3):
        assert any(all(not (mask >> b) & 1 for b in bits) for mask in made)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    out = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert out == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(1)
    texts = [_text(rng, 60) for _ in range(30)]
    texts += [t + " end" for t in texts[:10]] + texts[:5] + [None, "", "one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = near_duplicates(docs).orderBy("doc_id").collect()
    prints = np.array([int(r.fingerprint, 16) for r in rows], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 3
    label = np.arange(len(rows))
    while (new := np.where(near, label[None], len(rows)).min(axis=1)).tolist() != label.tolist():
        label = new
    assert [r.component_id for r in rows] == label.tolist()
    assert rows[-2].fingerprint == rows[-3].fingerprint == "0" * 16


def test_one_row_stays_of_each_document(spark):
    """Repeated rows, an id with two texts, and rows without an id."""
    rng = random.Random(10)
    a, b, c, d, e = (_text(rng, 60) for _ in range(5))
    rows = [(1, a), (1, a), (2, b), (3, a), (3, c), (None, d), (None, d), (None, e)]
    docs = spark.createDataFrame([(*r, len(r[1])) for r in rows], "doc_id long, text string, n_chars long")
    kept = one_of_each_group(spark, docs, "")
    left = without_repeats(spark, kept, "")
    for out in (kept, left):
        assert sorted((r.doc_id or 0, r.text) for r in out.collect()) == sorted([(1, a), (2, b), (3, c), (0, d), (0, e)])


def test_only_repeated_ids_get_a_second_fingerprint(spark):
    rng = random.Random(12)
    docs = spark.createDataFrame([(i, _text(rng, 20), 1) for i in range(50)], "doc_id long, text string, n_chars long")
    plan = one_of_each_group(spark, docs, "")._jdf.queryExecution().optimizedPlan().toString()
    _, _, selected = plan.partition("ArrowEvalPython")
    assert "Join LeftSemi" in selected, "texts are selected below the step that takes fingerprints"
    assert "Join LeftAnti" in plan, "only documents that don't simply stay are listed"


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 40), ["a", "b", None, "tiny"][min(3, i % 4 if i < 1200 else i % 2)] if i != 3 else "tiny") for i in range(2000)]
    out = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    found = out.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")).collect()
    assert abs(sum(r.target for r in found) - out.agg(F.sum("size")).first()[0]) < 1
    assert all(abs(r.taken - r.target) <= 80 and r.most <= 3 for r in found)
    assert sorted(out.collect(), key=str) == sorted(mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect(), key=str)


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(600, 16))
    x[10:60] = x[10]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    out = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), count=5, block=200).collect()
    hits = 0
    for q in range(0, 600, 20):
        score = (x * x[q]).sum(axis=1)
        score[q] = -np.inf
        best = np.lexsort((np.arange(600), -score))[:5].tolist()
        found = [r.vec_id for r in sorted((r for r in out if r.query_id == q), key=lambda r: r["rank"])]
        assert len(found) == 5
        hits += len(set(best) & set(found))
    assert hits >= 0.9 * 150


def test_toxicity_learns_marked_words(spark):
    """Invented texts; 'blargh' and 'snorfle' stand for insults."""
    rng = random.Random(4)
    rows = [(_text(rng, 80) + (" blargh snorfle " + _text(rng, 20) + " blargh" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    model = train_toxicity(rows[:300])
    assert np.mean([(model.score(t) >= 0.5) == bool(y) for t, y in rows[300:]]) > 0.9
    docs = spark.createDataFrame([(1, None), (2, ""), (3, rows[301][0])], "doc_id long, text string")
    assert drop_toxic(docs, model).count() == 3
    assert train_toxicity([]).score("blargh") < 0.01


def test_toxicity_learns_many_and_short_words():
    """Invented texts; random letters stand for insults."""
    rng = random.Random(11)
    insults = ["zqx", *("".join(rng.choices("bcdfghjkqxzvw", k=9)) for _ in range(150))]
    toxic = [_text(rng, 20) + " " + " ".join(rng.choices(insults, k=15)) + " end" for _ in range(300)]
    model = train_toxicity([(t, 1) for t in toxic] + [(_text(rng, 35), 0) for _ in range(300)])
    assert all(word.encode() in model.toxic for word in insults)


def test_toxicity_learns_word_beginnings():
    """Invented texts; no two toxic words are equal, but most begin alike, and in each language otherwise."""
    rng = random.Random(12)
    rows = []
    for i in range(1200):
        begins, words = ("grmblf", "alpha beta gamma delta") if i % 2 else ("ñüzqé", "één twee drie vier")
        said = [rng.choice(words.split()) + "".join(rng.choices("abcdefgh", k=3)) for _ in range(100)]
        if i % 8 < 2:
            said[::25] = [begins + "".join(rng.choices("abcdefgh", k=4)) for _ in said[::25]]
        rows.append((" ".join(said), int(i % 8 < 2)))
    model = train_toxicity(rows[:900])
    found = [[model.score(t) >= 0.5 for t, y in rows[900:][part::2] if y == toxic] for part in (0, 1) for toxic in (1, 0)]
    assert np.mean(found[0]) > 0.85 and np.mean(found[2]) > 0.85 and np.mean(found[1] + found[3]) < 0.05


def test_language_is_learnt_from_bytes(spark):
    rng = random.Random(5)
    words = {"de": "der die und nicht über schön", "fr": "le la été où français être", "en": "the and with this which there"}
    rows = [(" ".join(rng.choice(v.split()) for _ in range(60)), k) for k, v in words.items() for _ in range(60)]
    model = train_language_model(rows)
    docs = spark.createDataFrame([(*r, 1) for r in rows[::7]] + [(None, "und", 1), ("12 34", "und", 1)], "text string, lang string, score_ int")
    assert identify_language(docs, model).where("lang != lang_pred").count() == 0


def test_no_language_is_found_where_none_was_learnt(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    for rows in (docs, docs.where("false")):
        assert [tuple(r)[2:] for r in identify_language(rows, train_language_model([])).collect()] == [("und", 0.0)] * rows.count()


def test_fingerprints_follow_edits(spark):
    rng = random.Random(6)
    texts = [_text(rng, 300) for _ in range(20)]
    edited = [t[:1500] + "x" + t[1501:] for t in texts]
    pairs = spark.createDataFrame(list(enumerate(texts + edited + [None, ""])), "doc_id long, text string").withColumn("fingerprint", fingerprint(F.col("text")))
    found = {(r.a, r.b) for r in edit_links(pairs).collect()}
    assert sum((i, i + 20) in found for i in range(20)) >= 18
    assert all(b - a == 20 or (a, b) == (40, 41) for a, b in found)
    assert fingerprints(["", None, texts[0], texts[0]])[0] == fingerprints([None])[0]


def test_fingerprints_of_long_texts_follow_insertions():
    rng = random.Random(8)
    texts = ["".join(rng.choices("etaoin shrdlucmfw", k=100_000)) for _ in range(20)]
    for size, least in [(0, 1), (1, 0.95), (20, 0.8), (100, 0.5)]:
        longer = [t[:50] + "".join(rng.choices("etaoin", k=size)) + t[50:] for t in texts]
        both = [np.array([list(bytes.fromhex(x)) for x in fingerprints(side)]) for side in (texts, longer)]
        assert (both[0] == both[1]).mean() >= least
        assert (both[0] == np.roll(both[1], 1, axis=0)).mean() < 0.2


@pytest.mark.parametrize("cell", [4096, 3])
def test_near_copies_link_past_unlike_documents(spark, cell):
    """Each band of two like fingerprints is also held by an unlike one with a smaller id."""
    rng = np.random.default_rng(9)
    one = rng.integers(0, 256, 128, dtype=np.uint8)
    two = one.copy()
    two[0] ^= 1
    unlike = rng.integers(0, 256, (48, 128), dtype=np.uint8)
    for i, row in enumerate(unlike):
        row[i % 16 :: 16] = one[i % 16 :: 16]
    prints = [(i, row.tobytes().hex()) for i, row in enumerate([*unlike, one, two])]
    found = edit_links(spark.createDataFrame(prints, "doc_id long, fingerprint string"), cell=cell).collect()
    assert [tuple(r) for r in found] == [(48, 49, 127 / 128)]


def test_conversations_come_back(spark):
    """Made-up turns that hold the template's own marks."""
    odd = ["", "a\nb", r"\### x </turn> \h \\l", "####", "</turn>\n### user\n", "#" * 7]
    assert all(unescape(escape(t)) == t and "###" not in escape(t) and "</turn>" not in escape(t) for t in odd)
    rows = [(c, t, ["user", "assistant"][t % 2], "hello" if t == 0 else odd[(c + t) % 6]) for c in range(30) for t in range(1 + c % 5)]
    trees = conversation_trees(spark.createDataFrame([*rows, (99, 0, None, None)], "conv_id long, turn long, role string, text string"), tree_chars=400)
    back = {r.conv_id: r for r in read_trees(trees).collect()}
    assert len(back) == 31 and [tuple(t) for t in back[99].turns] == [("", "")]
    for c in range(30):
        own = [r for r in rows if r[0] == c]
        assert [tuple(t) for t in back[c].turns] == [(r[2], r[3]) for r in own]
        assert back[c].learnt == "".join(r[3] for r in own if r[2] == "assistant")
    assert sum(len(t.turns) for t in trees.collect()) < len(rows)


TEXTS = ["", " ", "  a  b", "Hello wörld\n\tand 梦 😀", "a" * 700 + " b", "x=1;  y=2", "aaaa aaa aa"]


def test_byte_pair_pieces_match_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, library = load_pieces(path), sentencepiece.SentencePieceProcessor(model_file=path)
    ids = model.encode(TEXTS)
    assert [x.tolist() for x in ids] == library.encode(TEXTS)
    assert [model.decode(x) for x in ids] == TEXTS


def test_unigram_pieces_match_the_library(tmp_path):
    """A small hand-made vocabulary with scores."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.trainer_spec.model_type = 1
    proto.normalizer_spec.name = "identity"
    proto.normalizer_spec.remove_extra_whitespaces = False
    for piece, score, kind in [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), ("▁", -3, 1), ("a", -4, 1), ("b", -4.5, 1), ("ab", -5, 1), ("▁ab", -6.25, 1), ("ba", -5.5, 1), ("aba", -7.1, 1)]:
        added = proto.pieces.add()
        added.piece, added.score, added.type = piece, score, kind
    path = str(tmp_path / "unigram.model")
    with open(path, "wb") as file:
        file.write(proto.SerializeToString())
    texts = ["ab", "abab ba", "bbaab aba", "a  b", "aacb"]
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert [x.tolist() for x in load_pieces(path).encode(texts)] == library.encode(texts)


@pytest.mark.parametrize("operator", [near_duplicates, mix_sources])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_attention_intervals_grow_with_branches_not_with_turns(spark):
    # Made-up chats: one of 10,000 turns, and two that leave it after its second and fifth turn.
    turns = [("user" if n % 2 else "assistant", f"turn {n}") for n in range(10_000)]
    chats = {1: turns, 2: [*turns[:2], ("user", "other")], 3: [*turns[:5], ("assistant", "")]}
    rows = [(c, n, *t) for c, said in chats.items() for n, t in enumerate(said)]
    trees = conversation_trees(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").coalesce(1), 1 << 30)
    trees = trees.coalesce(1).cache()
    read = {r.conv_id: [tuple(t) for t in r.turns] for r in read_trees(trees).collect()}
    assert read == chats
    for tree in trees.collect():
        by_start = {t.start: t for t in tree.turns}
        for turn in tree.turns:
            assert len(turn.attends) <= len(chats)
            assert turn.attends[-1].end == turn.end
            assert sum(a.end - a.start for a in turn.attends) == turn.position + turn.end - turn.start
            assert all(a.start in by_start for a in turn.attends)
