"""Parse SPDX license identifiers declared in source files.

Punctuation is significant in identifiers (``MIT-0`` is not ``MIT``), but the token automata ignore
it, so declarations are parsed from the raw text.
"""

import re
from collections.abc import Iterator

from macroloom.llm.licenses.automaton import split_words

# Words present in every declaration.
DECLARATION_KEYWORDS = frozenset({b"spdx", b"license", b"identifier"})

_NAME = rb"[a-z0-9]+(?:[.-][a-z0-9]+)*"
_DECLARATION = re.compile(
    rb"(?<![a-z0-9\x80-\xff])spdx-license-identifier:[ \t(]*"
    rb"(%s(?:[+) \t]+(?:and|or|with)[ \t(]+%s)*)" % (_NAME, _NAME)
)
# Suffix stripped to normalize an identifier to a label: ``GPL-3.0-or-later`` becomes ``gpl-3``.
_VERSION_SUFFIX = re.compile(rb"(\.0)?(-only|-or-later)?\Z")


def find_declared_licenses(text: bytes) -> Iterator[tuple[int, int, str]]:
    """Yield the declaration's first word index, word count and label for each declared license.

    An identifier without a template is used as its own label, in lowercase. License exceptions
    (``WITH`` clauses) are skipped.
    """
    first_word, byte_offset = 0, 0
    for declaration in _DECLARATION.finditer(text.lower()):
        first_word += len(split_words(text[byte_offset : declaration.start()]))
        byte_offset = declaration.start()
        length = len(split_words(declaration[0]))
        terms = [b"and", *re.findall(_NAME, declaration[1])]
        for operator, name in zip(terms[::2], terms[1::2], strict=True):
            if operator != b"with":
                yield first_word, length, _VERSION_SUFFIX.sub(b"", name).decode()
