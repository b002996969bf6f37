"""Tests that encoding each distinct word once yields the same token IDs as encoding full texts."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from phraseshelf.llm import jobs
from phraseshelf.llm.texts import ElementwiseCache
from phraseshelf.llm.tokens import make_document_encoder, resolve_tokenizer_path

# Synthetic text fragments that exercise every kind of token boundary.
TEXT_FRAGMENTS = [*"ast A1.,'|<\n\t\r  é日😀 \u0085 　᠎\x1c", "'ll", "<|endoftext|>"]


def test_encoder_matches_reference_tokenizer_on_random_texts(spark):
    tokenizer_path = resolve_tokenizer_path(jobs.BYTE_TOKENIZER)
    rng = random.Random(0)
    encode = make_document_encoder(spark, tokenizer_path, end_id=7)
    reference = Tokenizer.from_file(tokenizer_path)
    for _ in range(5):
        batch = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 30)))
            for _ in range(2000)
        ]
        ids, offsets = encode(pa.array(batch))
        expected = [[*encoding.ids, 7] for encoding in reference.encode_batch(batch)]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == expected


def test_cache_eviction_retains_most_frequently_used_keys():
    computed_keys = []

    def upper(keys):
        computed_keys.extend(keys.to_pylist())
        return pc.utf8_upper(keys)

    cache = ElementwiseCache(upper, limit=500)
    for batch_id in [*range(30), 0]:
        keys = ["often", *(f"once {batch_id} {n}" for n in range(5))]
        assert cache(pa.array(keys)).to_pylist() == [key.upper() for key in keys]
    assert computed_keys.count("often") == 1 and computed_keys.count("once 0 0") == 2
