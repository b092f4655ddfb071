"""Count BPE tokens without materialising token sequences.

Most pre-tokens are vocabulary entries. An entry does not necessarily encode to a single token,
because the merge order may segment its bytes differently, so each entry is verified once up front.
Tasks count verified pre-tokens by lookup and run BPE merges only on the rest.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.models import BPE

from letterweave.llm.batches import sliced_udf, to_python_strings
from letterweave.llm.vocabulary import MemoCache, Vocabulary, pre_tokenizer, to_symbols


def single_token_texts(vocabulary: Vocabulary) -> set[str]:
    """Return the strings that encode to exactly one token on their own."""
    bpe = BPE(vocabulary.ids, vocabulary.merges)
    texts = {raw.decode(errors="ignore") for raw in vocabulary.token_bytes().values()}
    verified = {
        text for text in texts if len(bpe.tokenize(to_symbols(text.encode()))) == 1
    }
    return verified | set(vocabulary.special)


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    output: str = "n_tokens",
) -> DataFrame:
    """Add the token count of each full text, in a single pass without a shuffle.

    Special tokens in the text count as one token each, and none are inserted. Null and empty texts
    have 0 tokens. Rows are processed independently, so duplicates and nulls in other columns are
    preserved. An existing ``output`` column is overwritten. Empty input returns no rows.
    """
    split = pre_tokenizer(vocabulary.special)
    bpe = BPE(vocabulary.ids, vocabulary.merges)
    counts = MemoCache(
        lambda pre_token: len(bpe.tokenize(to_symbols(pre_token.encode()))),
        fixed=dict.fromkeys(single_token_texts(vocabulary), 1),
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        totals = [
            sum(map(counts.__getitem__, split(text)))
            for text in to_python_strings(texts)
        ]
        return pa.array(totals, pa.int64())

    return docs.withColumn(output, sliced_udf(count_batch, "bigint")(text_column))
