import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from chicane.llm.vocabulary import read_vocabulary
from tests.llm.corpora import PROSE, make_documents, make_edge_case_rows

# Synthetic letter with a placeholder for a fictitious email address.
LETTER = (
    "Thank you for visiting our garden last spring. If you would like seeds from any of the flowers that you "
    "admired there, please write to {} and we will gladly send some before winter comes."
)


@pytest.mark.parametrize("has_rows", [True, False])
def test_pipeline_applies_all_stages(spark, tmp_path, has_rows):
    rows = [
        *make_edge_case_rows()[:-1],
        (10, PROSE.replace(" ", "\n")),
        (11, PROSE.replace("evening", "night")),
        (12, LETTER.format("robin@example.org")),
        (13, "buy now " * 40),
    ]
    make_documents(spark, rows * has_rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()

    tokenizer = Tokenizer.from_buffer(read_vocabulary("word_bpe_49k.json"))
    expected = [(1, PROSE), (12, LETTER.format("[EMAIL]"))] * has_rows
    actual = sorted(
        (chunk.doc_id, np.frombuffer(chunk.ids, "<u4").tolist()) for chunk in chunks
    )
    assert actual == [
        (doc_id, [*tokenizer.encode(text).ids, 1]) for doc_id, text in expected
    ]
    assert len({chunk.sequence_id for chunk in chunks}) == has_rows
