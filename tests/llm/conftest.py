import pytest
from tokenizers import Tokenizer

from firmlake.llm.queries import TOKENIZER
from firmlake.llm.tokenizing import Vocabulary, resolve_tokenizer_path


@pytest.fixture(scope="session")
def sample_corpus(sample_register):
    """Return the path to a corpus of 1,000 realistic labelled documents."""
    return sample_register


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary(spark, resolve_tokenizer_path(TOKENIZER))


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that encodes text to token IDs directly with the tokenizers library."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
