"""Test quality metrics against reference counts, and filtering on synthetic low-quality text."""

import base64
import math
import random
from collections import Counter

import pytest
import sentencepiece

from reviewrec.llm import jobs, quality
from reviewrec.llm.vocabularies import SentencePieceVocabulary, resolve_vocabulary_path
from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import Doc


def plain_counts(doc):
    words = corpus.split_words(doc.text)
    lines = [line for line in (doc.text or "").split("\n") if corpus.split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            pos + k
            for pos, t in enumerate(trigrams)
            if trigram_counts[t] > 1
            for k in range(3)
        }
    )
    return (
        doc.doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in doc.text or ""),
        len(lines) - len(set(lines)),
        n_repeated_words,
        len(words) < 50 or 100 * n_repeated_words > 50 * len(words),
    )


def test_counts_match_reference(spark, corpus_dir):
    actual = jobs.rate_quality(spark, corpus_dir).toArrow()
    assert_same_rows(
        actual.select(range(7)), list(map(plain_counts, corpus.read(corpus_dir)))
    )
    assert all(
        r["kept"] == (not r["base_failed"] and not r["outside"])
        for r in actual.to_pylist()
    )


def test_tokenizer_fertility_matches_full_text_encoding(spark):
    path = resolve_vocabulary_path("piece_bpe_32k.model")
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=str(path))
    text = "The quick brown fox, the lazy dog: ᚠᚢᚦ and naïve 𓀀 words"
    token_ids = tokenizer.encode(text)
    entropy = -sum(
        n / len(token_ids) * math.log2(n / len(token_ids))
        for n in Counter(token_ids).values()
    )
    docs_df = corpus.create_docs_df(spark, [Doc(1, text)])
    row = quality.compute_text_metrics(docs_df, [SentencePieceVocabulary(path)]).first()
    assert row.script == "Latin"
    assert row.chars_per_token == pytest.approx(
        [len(text.replace(" ", "")) / len(token_ids)]
    )
    assert (
        row.fallback_share
        == pytest.approx([sum(map(tokenizer.is_byte, token_ids)) / len(token_ids)])
        != [0]
    )
    assert row.token_entropy == pytest.approx([entropy / math.log2(len(token_ids))])


def test_rejects_docs_outside_language_or_script_thresholds(spark, tmp_path):
    rng = random.Random(0)
    clean_docs = [
        Doc(i, corpus.generate_text(i, 300, lang), lang)
        for i, lang in enumerate(["en", "ru"] * 40)
    ]
    # Synthetic low-quality text: base64 noise, prose with rare glyphs, and repeated syllables.
    noise = " ".join(base64.b64encode(rng.randbytes(9)).decode() for _ in range(200))
    rare_glyph_text = corpus.generate_text("strewn", 300).replace("ing", "ing𓀀")
    repetitive_text = " ".join("ou" * rng.randint(1, 40) for _ in range(200))
    low_quality_docs = [
        Doc(100, noise),
        Doc(101, noise, None),
        Doc(102, rare_glyph_text),
        Doc(103, repetitive_text),
    ]
    script_fallback_docs = [
        Doc(90, corpus.generate_text(90, 300, "ru"), None),
        Doc(91, corpus.generate_text(91, 300), "nl"),
    ]
    data_dir = corpus.write(
        tmp_path, clean_docs + script_fallback_docs + low_quality_docs
    )
    quality_df = jobs.rate_quality(spark, data_dir)
    rejected = dict(quality_df.filter("NOT kept").select("doc_id", "outside").collect())
    assert rejected.keys() == {100, 101, 102, 103}
    assert "chars_per_token" in rejected[100] and "chars_per_token" in rejected[101]
    assert "fallback_share" in rejected[102] and "token_entropy" in rejected[103]


def test_keeps_docs_labelled_high_quality(spark, medium_dir):
    high_quality_df = spark.read.parquet(f"{medium_dir}/labels.parquet").filter(
        "quality = 1"
    )
    rated_df = (
        jobs.rate_quality(spark, medium_dir)
        .join(high_quality_df, "doc_id")
        .filter("NOT base_failed")
    )
    assert rated_df.selectExpr("avg(int(kept))").first()[0] >= 0.98
