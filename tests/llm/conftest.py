import pyarrow.parquet as pq
import pytest

from corate.llm.subwords import tokenizer_path


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return tokenizer_path("byte_bpe_50k.json")
