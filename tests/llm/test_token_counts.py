"""Counts against the unigram model of the tokenizer library, ties and unknown characters included."""

import os
import random

import pytest
from tokenizers import Tokenizer, models

from basketry.llm.token_counts import BLANK, UnigramCounter, count_tokens, zipf_vocabulary

BYTES = [(f"<0x{b:02X}>", -50.0) for b in range(256)]


def plain_counter(vocabulary):
    model = Tokenizer(models.Unigram([("<unk>", -50.0), *BYTES, *vocabulary], unk_id=0, byte_fallback=True))
    return lambda text: len(model.encode(BLANK + text.replace(" ", BLANK)).ids) if text else 0


@pytest.mark.parametrize("seed", range(4))
def test_ties_and_unknown_characters(seed):
    rng = random.Random(seed)
    pieces = {"".join(rng.choices("abé" + BLANK * (k == 0), k=1)) + "".join(rng.choices("abé", k=rng.randrange(4))) for k in range(40)}
    pieces |= {BLANK, BLANK * 2, BLANK + "a"}
    pieces -= {"b"}
    vocabulary = [(p, -float(rng.randint(1, 6))) for p in sorted(pieces)] + [("worst", -50.0)]
    counter, plain = UnigramCounter(vocabulary), plain_counter(vocabulary)
    for _ in range(500):
        text = "".join(rng.choices("aabbé  \n☃𝄞", k=rng.randrange(30)))
        assert counter.count(text) == plain(text), text


def test_documents_of_a_real_vocabulary(spark, data_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = zipf_vocabulary(path)
    worst = vocabulary[-1][1]
    plain = Tokenizer(models.Unigram([("<unk>", worst), *[(b, worst) for b, _ in BYTES], *vocabulary], unk_id=0, byte_fallback=True))
    texts = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    texts += [None, "", "  two  spaces ", "long" * 20_000, "\n\n", "tab\té日本語🙂"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, "no id", "")], "doc_id long, text string, n_tokens string")
    got = {r.doc_id: (r.n_chars, r.n_tokens) for r in count_tokens(docs, path).collect()}
    for i, text in enumerate(texts):
        want = len(plain.encode(BLANK + text.replace(" ", BLANK)).ids) if text else 0
        assert got[i] == (len(text or ""), want)
    assert None in got and count_tokens(docs.limit(0), path).collect() == []
