"""Test partwise encoding against whole-text encoding with the tokenizers library."""

import numpy as np
import pyarrow as pa
import pytest

from lakeloom.llm.vocabulary import (
    TOKEN_ID,
    PartwiseEncoder,
    library_tokenizer,
    read_tokenizer,
)
from tests.llm.support import generate_edge_case_texts, read_column_by_id


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_partwise_encoding_matches_whole_text_encoding(spark, sample_dir, file):
    definition = read_tokenizer(spark, file)
    encoder = PartwiseEncoder(definition)
    tokenizer = library_tokenizer(definition)
    sample_texts = [text or "" for text in read_column_by_id(sample_dir).values()]
    for texts in (
        [" ", "alone", "", "ends  ", "\nbegins", "it'", "s"],
        generate_edge_case_texts(20_000),
        sample_texts,
        [""],
    ):
        actual = [
            np.frombuffer(ids, TOKEN_ID).tolist()
            for ids in encoder(pa.array(texts)).to_pylist()
        ]
        assert actual == [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
