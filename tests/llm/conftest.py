import pytest
import sentencepiece
from tokenizers import Tokenizer

from starsift import bounded
from starsift.llm.queries import BYTE_BPE_FILE, PIECE_BPE_FILE
from starsift.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes a whole text to reference token IDs with the tokenizers library."""
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_BPE_FILE)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def piece_library():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_BPE_FILE))
    )


@pytest.fixture
def nothing_is_small(monkeypatch, wide_shuffles):
    """Disable ``collect_if_small`` to force operators onto their large-table code paths."""
    monkeypatch.setattr(bounded, "collect_if_small", lambda *_: None)
