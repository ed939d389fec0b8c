"""The corpus operators against plain Python on odd rows and on the small tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F

from tests.conftest import tables
from tests.llm import references as R
from tests.llm.samples import documents, empty_documents
from wagegrid.llm import decontamination, disclosure, lattice_lm, ngram_join, piece_codec, quality_rules, token_counts, toxicity
from wagegrid.llm.common import held_out, read_corpus, stored
from wagegrid.llm.pieces import MARKED_WORD, load_pieces, tokenizer_path

MODEL = tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module", params=["odd rows", "odd", "sf0.01", "empty"])
def docs(request, spark):
    if request.param == "empty":
        return empty_documents(spark)
    if request.param == "odd rows":
        return stored(documents(spark), "odd-rows")
    return read_corpus(spark, tables(request.param), "documents")


@pytest.fixture(scope="module")
def rows(docs):
    return [tuple(r) for r in docs.select("doc_id", "text").collect()]


def same(found, expected):
    assert Counter(map(tuple, found)) == Counter(map(tuple, expected))


def test_near_duplicates_equal_a_comparison_of_all_pairs(docs, rows):
    found = ngram_join.ngram_groups(docs).select("doc_id", "n_shingles", "component_id").collect()
    same(found, R.near_duplicates(rows))


def test_quality_rule_counts(docs, rows):
    found = quality_rules.measure(docs).select("doc_id", "rules.*").collect()
    same(found, [(key, *R.quality(text)) for key, text in rows])


def test_private_values(docs, rows):
    found = docs.select("doc_id", disclosure.protected_spans(F.col("text")).alias("spans")).collect()
    same(
        [(r[0], tuple((s["start"], s["kind"], s["end"]) for s in r[1])) for r in found],
        [(key, tuple(R.private_spans(text))) for key, text in rows],
    )


def test_private_spans_keep_the_values_and_redaction_removes_them(docs, rows):
    found = disclosure.find_private(docs).select("doc_id", "text", "private", disclosure.redacted(F.col("text"), F.col("private")).alias("clean")).collect()
    same([(r["doc_id"], r["text"]) for r in found], rows)
    for r in found:
        spans = [(s["start"], s["kind"], s["end"]) for s in r["private"]]
        assert [s for s in spans if s[1] < 4] == R.private_spans(r["text"])
        assert r["clean"] == r["text"] if not spans else "@c-d.example.org" not in r["clean"]


def test_benchmark_hits(spark, docs, rows):
    taken = [t for _, t in rows if t and 12 < len(t.split()) < 5000][:3]
    items = [(i, " ".join(t.split()[2:40])) for i, t in enumerate(taken)] + [(7, "two words"), (8, None), (9, ""), (None, "la la la"), (7, "two words")]
    items += [tuple(r) for r in read_corpus(spark, tables("sf0.01"), "benchmark").collect()]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = [(key, *(lambda n, hit, ids: (n, hit, tuple(ids)))(*R.benchmark_hits(text, items))) for key, text in rows]
    for block_words in (decontamination.BLOCK_WORDS, 300):
        found = decontamination.decontaminate(docs, benchmark, block_words=block_words)
        found = found.select("doc_id", "found.n_words", decontamination.hit_words().alias("n"), "found.items").collect()
        same([(*r[:3], tuple(r[3])) for r in found], expected)


def test_token_counts_equal_the_library(docs, rows):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    found = token_counts.count_tokens(docs, MODEL).collect()
    sizes = [(key, len((text or "").encode()), len(library.encode(text or ""))) for key, text in rows]
    same(found, [(*s, s[2] > token_counts.TOKEN_LIMIT) for s in sizes])


def test_pieces_decode_to_the_same_text(docs, rows):
    found = piece_codec.encode_texts(docs, MODEL)
    assert found.where(~F.col("decoded").eqNullSafe(F.coalesce("text", F.lit("")))).count() == 0
    assert found.count() == len(rows)


def test_pieces_score_best():
    pieces = load_pieces(MODEL)
    names = {i: p for p, i in pieces.ids.items()}

    def best(word):
        if not word:
            return 0.0
        return max(pieces.scores[word[:k]] + best(word[k:]) for k in range(1, len(word) + 1) if word[:k] in pieces.scores)

    found = piece_codec.encode_words([" there", " thereof", " the", " banana", " bananas", " zzzzq"], pieces)
    for word, ids in found.items():
        assert "".join(names[i] for i in ids) == word
        assert sum(pieces.scores[names[i]] for i in ids) == pytest.approx(best(word))


def test_pieces_of_whole_texts_equal_a_plain_search(rows):
    """Every start of the last piece is tried, and each word is encoded on its own."""
    pieces = load_pieces(MODEL)
    unknown = min(pieces.scores.values()) - 10

    def plain(word):
        best, path = [0.0], [[]]
        for end in range(1, len(word) + 1):
            options = [(best[k] + pieces.scores[word[k:end]], -k) for k in range(max(0, end - 20), end) if word[k:end] in pieces.scores]
            if word[end - 1] not in pieces.scores:
                options.append((best[end - 1] + unknown, 1 - end))
            score, start = max(options)
            best.append(score)
            path.append([*path[-start], word[-start:end]])
        return [i for p in path[-1] for i in ([pieces.ids[p]] if p in pieces.ids else [pieces.byte_ids[b] for b in p.encode()])]

    assert max(map(len, pieces.ids)) <= 20
    words = {w for _, text in rows[:200] if text for w in MARKED_WORD.findall(" " + text) if len(w) < 200}
    assert piece_codec.encode_words(words, pieces) == {word: plain(word) for word in words}


def test_word_model_and_lattice_scores(docs, rows):
    marked = docs.select("doc_id", "text", held_out("doc_id", 7, 2).alias("held_out"))
    expected = defaultdict(list)
    for key, *rest in R.word_model(rows):
        expected[key].append(rest)
    for frequent in (lattice_lm.FREQUENT_WORDS, 20):
        found = lattice_lm.score_texts(marked, MODEL, frequent=frequent).collect()
        assert len(found) == len(rows)
        for r in found:
            assert any(
                [r["n_tokens"], r["n_known"], r["train_tokens"]] == e[:3] and r["base_score"] == pytest.approx(e[3]) for e in expected[r["doc_id"]]
            )
            assert r["score"] < 0


def test_lattice_sums_over_all_segmentations():
    from math import exp, log

    lattice = lattice_lm.Lattice({"a": log(0.3), "b": log(0.2), "ab": log(0.1), "aba": log(0.05)}, [log(0.001)] * 256)
    # a|b|a + ab|a + aba
    assert exp(lattice.forward("aba")[-1]) == pytest.approx(0.3 * 0.2 * 0.3 + 0.1 * 0.3 + 0.05)
    assert exp(lattice.forward("é")[-1]) == pytest.approx(0.001**2)


def test_toxicity_on_held_out_documents(spark):
    folder = tables("sf0.1")
    found = toxicity.document_toxicity(spark, folder).where("held_out").join(read_corpus(spark, folder, "labels"), "doc_id").collect()
    toxic = [r["score"] for r in found if r["toxic"] == 1]
    clean = [r["score"] for r in found if r["toxic"] == 0]
    above = sum((t > c) + (t == c) / 2 for t in toxic for c in clean) / (len(toxic) * len(clean))
    assert above > 0.9
    assert sum((r["score"] >= 0.5) == (r["toxic"] == 1) for r in found) / len(found) > 0.95


def test_toxicity_without_labels_or_texts(spark, docs, rows):
    model = toxicity.fit_toxicity(docs.select("text", F.lit(None).cast("int").alias("toxic")))
    assert model[1] == {}
    scores = [r["score"] for r in toxicity.score_toxicity(docs, model).collect()]
    assert len(scores) == len(rows)
    assert all(0 <= s <= 1 for s in scores)


def test_the_vocabulary_comes_from_the_environment():
    assert os.path.isfile(MODEL)
