"""Small made-up texts, with brute-force versions of what the operators return."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playmart.llm.decontamination import benchmark_copies
from playmart.llm.language import identify_language, learn_profiles
from playmart.llm.near_duplicates import near_duplicate_groups
from playmart.llm.packing import hilbert_keys, pack_documents
from playmart.llm.page_text import default_model, main_text
from playmart.llm.personal_data import _replaced, default_tagger, find_spans, pattern_spans
from playmart.llm.sharding import shard_by_bytes
from playmart.llm.token_files import read_documents, write_token_files
from playmart.llm.toxicity import learn_toxicity, offending_sentences, toxicity
from playmart.llm.word_tokens import WordEncoder
from playmart.session import scratch_path

BASE = [f"word{i}" for i in range(60)]
TEXTS = [
    (0, " ".join(BASE)), (1, " ".join(BASE)), (2, " ".join([*BASE[:58], "x", "y"])), (3, None), (4, ""), (5, "one two"),
    (6, "One  TWO"), (7, "nothing like the others is in this text at all"), (8, "Don't stop! <|endoftext|> ÉTÉ 3.14 " * 700), (5, "one two"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "extra") for i, t in TEXTS], "doc_id long, text string, score string")


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_near_duplicates_of_odd_texts(docs):
    found = sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect())
    assert [(i, c) for i, _, c, _ in found] == [(0, 0), (1, 0), (2, 0), (3, 3), (4, 4), (5, 5), (5, 5), (6, 5), (7, 7), (8, 8)]
    assert [n for _, n, _, _ in found[:6]] == [56, 56, 56, 0, 0, 1]


def test_near_duplicates_of_no_documents(docs):
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_word_encoder_gives_the_tokenizers_ids(tokenizer):
    texts = [t for _, t in TEXTS] + ["a.b,c;d “q”… ée, İs", " \x85 c", "ends . , !?x 'll can't."]
    ids, bounds = WordEncoder(tokenizer).encode(pa.array(texts))
    plain = Tokenizer.from_file(tokenizer)
    for text, a, b in zip(texts, bounds[:-1], bounds[1:]):
        assert ids[a:b].tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_token_files_and_packing_hold_every_id(spark, docs, tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    sizes = sorted((i, len(plain.encode(t or "", add_special_tokens=False).ids) + 1) for i, t in TEXTS)
    folder = scratch_path(spark, "tokens")
    rows = sorted((r.start, r.doc_id, r.n_tokens) for r in read_documents(write_token_files(docs, folder, tokenizer), folder).collect())
    assert [(i, n) for _, i, n in rows] == sizes
    assert [s for s, _, _ in rows] == [sum(n for _, n in sizes[:k]) for k in range(len(sizes))]
    pieces = pack_documents(docs, tokenizer, length=64).collect()
    assert sum(p.length for p in pieces) == sum(n for _, n in sizes)
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert all(n <= 64 and n & (n - 1) == 0 for n in filled.values())


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(cells, bits=3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_contiguous_and_gapless(docs):
    rows = shard_by_bytes(docs, shards=3).orderBy("shard", "slot").collect()
    assert [r.doc_id for r in rows] == sorted(i for i, _ in TEXTS)
    for shard in {r.shard for r in rows}:
        slots = [r.slot for r in rows if r.shard == shard]
        assert slots == list(range(len(slots)))


def test_benchmark_copies_with_other_numbers(spark):
    item = "if a train with 12 cars leaves the old station and each of the 12 cars holds 40 people how many people are there"
    benchmark = spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, f"Some words before. {item}"), (2, item.replace("12", "7").replace("40", "95")),
        (3, item.replace("12", "7", 1)), (4, "a clean text about trains and cars"), (5, None), (1, f"Some words before. {item}"),
    ], "doc_id long, text string")
    assert sorted(r.doc_id for r in benchmark_copies(docs, benchmark).collect()) == [1, 2]


def test_benchmark_copies_beside_the_same_question_with_other_numbers(spark):
    item = "if a train with 12 cars leaves the old station and each of the 12 cars holds 40 people how many people are there"
    other = item.replace("12", "7").replace("40", "95")
    edited = item.replace("old station", "old railway station")
    docs = spark.createDataFrame([
        (1, f"{item}\n{other}"), (2, f"{other} {edited}"), (3, f"{item} {'more text ' * 50} and each of the 9 cars holds 3 people"),
        (4, item.replace("12", "7", 1)),
    ], "doc_id long, text string")
    found = benchmark_copies(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == [1, 2, 3]


def test_benchmark_copies_with_names_anywhere_in_a_sentence(spark):
    benchmark = spark.createDataFrame([(1, "Tom has 3 apples. Anna has 5 apples. How many apples do they have?"), (2, "What is the capital of France?")],
                                      "item_id long, text string")
    docs = spark.createDataFrame([(1, "Ben has 4 apples. Mia has 6 apples. How many apples do they have?"), (2, 'He asked, "What is the capital of France?"'),
                                  (3, "Nobody knows how many there are or what they do.")], "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in benchmark_copies(docs, benchmark).collect()) == [(1, 1), (2, 2)]


def test_benchmark_copies_of_sums(spark):
    benchmark = spark.createDataFrame([(1, "12 * 34 = ?"), (2, "3 m 5 cm + 2 m"), (3, "7"), (4, "1, 1, 2, 3, 5, 8, 13, 21, 34, 55")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Work out 12*34 = ? without help, then 3 m 5 cm + 2 m."), (2, "12 + 34 = ? and 7 and 34 * 12"),
                                  (3, "It goes 1, 1, 2, 3, 5, 8, 13, 21, 34, 55 and on")], "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in benchmark_copies(docs, benchmark).collect()) == [(1, 1), (1, 2), (3, 4)]


def test_languages_of_texts_without_letters(spark):
    rows = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, "12 !", "en"), (4, None, None)],
                                 "doc_id long, text string, lang string")
    for known in (rows, rows.limit(0)):
        found = {r.doc_id: r.lang for r in rows.select("doc_id", identify_language("text", learn_profiles(known))["lang"].alias("lang")).collect()}
        assert found[3] == found[4] == "und" and (found[1], found[2]) == (("en", "de") if known is rows else (None, None))


def test_main_text_of_a_page():
    page = ('<body><div class="menu"><a href=x>Home</a></div><div id=content><h1>T &amp; a</h1><p>One two <a href=x>three</a> four.'
            '<p>Five  six seven\neight nine<div class="comments"><p>nice post</p></div></div><script>"<p>no</p>"</script></body>')
    assert main_text(page, default_model()) == "T & a\nOne two three four.\nFive six seven eight nine"
    assert main_text(None, default_model()) == main_text("", default_model()) == ""


def test_main_text_after_a_head_without_end_tag():
    article = "<article><h1>A title</h1><p>" + "One two three four. " * 20 + "</p></article>"
    whole = main_text(f"<html><head><title>x</title></head><body>{article}</body></html>", default_model())
    assert whole.startswith("A title")
    for start in ("<head><title>x</title><body>", "<head><meta charset=utf-8><title>x</title>"):
        assert main_text(start + article, default_model()) == whole


def test_bracketed_address_in_a_text_without_digits():
    # The address is made up for this test.
    text = "The choir meets in the old hall. Please contact maria.keller(at)example.org for details about the next concert. " + "All are welcome. " * 9
    [(_, spans)] = find_spans([text], default_tagger())
    assert [(k, text[a:b]) for k, a, b in spans] == [("email", "maria.keller(at)example.org")]
    assert _replaced(pa.array([text, "clean"]), default_tagger()).to_pylist() == [text.replace("maria.keller(at)example.org", "<EMAIL>"), "clean"]


def test_toxicity_learned_from_long_texts(spark):
    # Made-up texts of more than 20,000 bytes; one invented word stands for an insult.
    plain = "A quiet day went by in the town. " * 700
    rows = [(i, plain + ("You are a grumblewort. " if i % 2 else "") + plain, i % 2) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = learn_toxicity(docs).score(pa.array([rows[1][1], rows[0][1], "You grumblewort."]))
    assert scores[0] >= 0.7 and scores[1] < 0.5 and scores[2] >= 0.7
    assert learn_toxicity(docs.limit(0)).score(pa.array([plain, "", None])).tolist() == [0, 0, 0]


def test_offending_sentences_are_located(spark):
    # Made-up texts; two invented words stand for insults.
    rows = [(i, "A quiet day. " + ("You grumblewort! " if i % 4 == 1 else "You snagglefoot! " if i % 4 == 3 else "") + "It went by.", i % 2) for i in range(80)]
    model = learn_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    texts = [(1, "One. Two! ... You grumblewort.\nA quiet day. You grumblewort! It went by."), (1, "You grumblewort."), (2, "A quiet day."), (3, None), (4, " . ! ")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    placed = [r.found for r in docs.coalesce(1).select(toxicity("text", model).alias("found")).collect()]
    assert [f.worst_sentence for f in placed] == [2, 0, None, None, None]
    assert [f.score >= 0.7 for f in placed] == [True, True, False, False, False]
    found = {(r.doc_id, r.sentence) for r in offending_sentences(docs, model).collect()}
    assert found == {(1, 0), (1, 2), (1, 4)} and placed[0].worst_score >= 0.5


@pytest.mark.parametrize("page, ending", [
    ('<body><nav><a href=x>Home</a></nav><div class="content with-sidebar">{}</div>', "four."),
    ('<body><div class="content">{}<ul><li><a href=x>First link</a></li><li><a href=y>Second link</a></li></ul><p>The end.</p></div>', "\nFirst link\nSecond link\nThe end."),
    ('<body><article>{}</article><div id="disqus_thread"><div><b>Ann</b><p>Nice post, thanks for it.</p></div></div>', "four."),
])
def test_articles_with_names_links_and_comments_of_others(page, ending):
    text = main_text(page.format("<h1>A title</h1><p>" + "One two three four. " * 20 + "</p>"), default_model())
    assert text.startswith("A title\nOne two") and text.endswith(ending)


def test_pattern_spans_of_made_up_data():
    text = "mail a.b@c-d.example.org, 10.0.0.255 and 10.0.0.256, card 4111 1111 1111 1111, +1 (555) 010-9999."
    assert [(k, text[a:b]) for k, a, b in pattern_spans(text)] == [
        ("email", "a.b@c-d.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
