"""Default tokenizers for the jobs, and tokenizer path resolution."""

import os

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
PIECE_TOKENIZER = "piece_bpe_32k.model"


def resolve_tokenizer_path(name: str) -> str:
    """Return `name` if it is an absolute path; otherwise resolve it against `$TOKENIZER_DIR`."""
    return (
        name if os.path.isabs(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )
