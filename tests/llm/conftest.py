from collections.abc import Iterator
from contextlib import nullcontext

import pytest
from tokenizers import Tokenizer

from namewatch.llm.bpe import load_vocabulary
from namewatch.llm.transducer import Vocabulary
from tests.llm.corpus import tokenizer_path
from tests.support.builders import large_data_paths


@pytest.fixture(params=["small", "large"])
def either_size(request, spark) -> Iterator[None]:
    """Run a test once with broadcasts, and once on the code paths for tables above the broadcast threshold."""
    with large_data_paths(spark) if request.param == "large" else nullcontext():
        yield


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_vocabulary()


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path())
