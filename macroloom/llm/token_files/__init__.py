"""Store a corpus's token ids in bit-packed files that support random access."""

from macroloom.llm.token_files.files import TokenFile, write_token_file

__all__ = ["TokenFile", "write_token_file"]
