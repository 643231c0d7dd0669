"""Line-first cleaning: lines that fail a rule are removed, then documents that lose too much go.

Each line is judged on its own: short lines that do not end a sentence (headings, buttons), menus,
legal and consent notices, lines full of symbols, and repeats of an earlier line fail. The document is
kept if enough of its text is left. Running prose passes whatever its language.

Two whole-text measures are added, because no single line shows them: very short documents, and those in
which most words belong to repeated three-word windows, are rejected as well.

Defined cases: a null text has no words and is rejected; ids are passed through, repeated or null; an
empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from custvalue.llm.texts import id_and_text, text_slices

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: A document goes when its failed lines hold more than this share of its characters.
MOST_REMOVED = 0.5
#: Lines with fewer words must end like a sentence.
SHORT_LINE_WORDS = 8
#: A line is a menu if it has so many separators, and one for every so many words.
LEAST_SEPARATORS = 3
WORDS_PER_SEPARATOR = 5
#: A line with a typical phrase is a notice if it has a legal term for every so many words.
WORDS_PER_LEGAL_TERM = 12
MOST_SYMBOLS_PER_WORD = 0.5

SYMBOLS = b"#*$%&|<>"
SENTENCE_END = re.compile(rb"(?:[.!?:;\"')\]]|\xe2\x80[\x99\x9d\xa6]|\xc2\xbb)\s*\Z")
SEPARATORS = (b"|", b">", b"\xc2\xbb", b"\xe2\x80\xa2")
NOTICE = re.compile(
    rb"all rights reserved|privacy policy|terms of (?:use|service)|use of cookies|accept (?:all )?cookies"
    rb"|enable javascript|licensed under|copyright (?:\(c\)|\xc2\xa9)|sign up for our newsletter"
    rb"|alle rechte vorbehalten|tous droits r\xc3\xa9serv\xc3\xa9s|todos los derechos reservados",
    re.IGNORECASE,
)
LEGAL_TERM = re.compile(
    rb"all rights reserved|copyright|licen[cs]e|permission|permitted|warrant(?:y|ies)|liab(?:le|ility)|damages"
    rb"|trademark|applicable law|terms (?:of|and)|you (?:may|agree|accept)|privacy|cookie|consent|personal (?:data|information)"
    rb"|third[ -]part(?:y|ies)|opt[ -]out|unsubscribe|newsletter|javascript"
    rb"|rechte vorbehalten|urheberrecht|haftung|genehmigung|zustimmung|einwilligung|datenschutz|personenbezogen"
    rb"|droits r\xc3\xa9serv\xc3\xa9s|droits? d.auteur|autorisation|responsabilit\xc3\xa9|consentement|donn\xc3\xa9es personnelles"
    rb"|derechos reservados|derechos de autor|autorizaci\xc3\xb3n|responsabilidad|consentimiento|datos personales",
    re.IGNORECASE,
)

RESULT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "removed_share double, base_failed boolean, kept boolean, clean_text string"
)


def line_fails(line: bytes) -> bool:
    """Whether a line with words is a fragment, a menu, a notice or mostly symbols."""
    words = len(line.split())
    if words < SHORT_LINE_WORDS and not SENTENCE_END.search(line):
        return True
    return is_menu(line, words) or is_notice(line, words) or count_symbols(line) > MOST_SYMBOLS_PER_WORD * words


def is_menu(line: bytes, words: int) -> bool:
    separators = sum(map(line.count, SEPARATORS))
    return separators >= LEAST_SEPARATORS and separators * WORDS_PER_SEPARATOR >= words


def is_notice(line: bytes, words: int) -> bool:
    """Whether legal terms run through the whole line; prose that only mentions one is no notice."""
    return bool(NOTICE.search(line)) and len(LEGAL_TERM.findall(line)) * WORDS_PER_LEGAL_TERM >= words


def count_symbols(text: bytes) -> int:
    return sum(text.count(symbol) for symbol in SYMBOLS)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window which the text holds at least twice."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    covered, end = 0, 0
    for at, window in enumerate(windows):
        if found[window] > 1:
            covered += at + 3 - max(at, end)
            end = at + 3
    return covered


def judge(text: bytes) -> tuple:
    """The measures of one text, in the order of ``RESULT`` without the id."""
    words = text.split()
    seen: set[bytes] = set()
    lines, repeats = [], 0
    for line in text.split(b"\n"):
        if line in seen:
            repeats += 1
        elif not line.split():
            lines.append(line)
        else:
            seen.add(line)
            if not line_fails(line):
                lines.append(line)
    clean = b"\n".join(lines)
    size, repeated = sum(map(len, words)), repeated_words(words)
    removed = 1 - sum(map(len, clean.split())) / size if size else 0.0
    failed = len(words) < LEAST_WORDS or 100 * repeated > MOST_REPEATED_PERCENT * len(words)
    return (
        len(words),
        len(b"".join(words).decode()),
        count_symbols(text),
        repeats,
        repeated,
        removed,
        failed,
        not failed and removed <= MOST_REMOVED,
        clean.decode(),
    )


def clean_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row: its measures, whether it is kept, and the text without the lines that failed."""
    names = [field.split()[0] for field in RESULT.split(", ")]
    kinds = [pa.int64()] * 5 + [pa.float64(), pa.bool_(), pa.bool_(), pa.string()]

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            columns = zip(*map(judge, texts), strict=True)
            arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([ids, *arrays], names)

    return id_and_text(docs, id_column, text_column).mapInArrow(clean, RESULT)
