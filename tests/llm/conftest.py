import pytest
from tokenizers import Tokenizer

from shelflake.llm.support.tokenizer import resolve_tokenizer_path
from tests.llm.corpus import make_edge_case_documents, read_rows, write_corpus


@pytest.fixture(scope="session")
def samples(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def mixed_corpus(samples, tmp_path_factory):
    """Corpus directory with the sample documents, synthetic near-duplicates of some, and the edge-case documents."""
    rows = read_rows(samples)
    near_duplicates = [
        (-9 * doc_id - n_dropped, text.split(" ", n_dropped)[-1])
        for doc_id, text in rows[:20]
        for n_dropped in (2, 4, 8)
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        rows + near_duplicates + make_edge_case_documents(),
    )


@pytest.fixture(scope="session")
def token_ids():
    """Function that encodes text to token IDs by calling the tokenizers library directly."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
