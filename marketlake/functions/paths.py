"""Path splitting for registered vendor files.

File paths carry meaning: the short name of a daily file names its exchange
(``NYSE_20240830.csv``), the stem of a per-ticker history names its ticker
(``aaa.us.txt``) and the last folder of a listing names its exchange
(``NYSE\\symbols.xml``). Paths arrive with Windows (``\\``) or POSIX (``/``)
separators; both are accepted. Everything is a built-in regex or substring
expression so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEP = r"[\\/]"
_NOT_SEP = r"[^\\/]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_separator(path: Column | str) -> Column:
    return _col(path).rlike(_SEP)


def short_name(path: Column | str) -> Column:
    """Text after the last separator, or the whole path when there is none."""
    return F.regexp_extract(_col(path), f"({_NOT_SEP}*)$", 1)


def directory(path: Column | str) -> Column:
    """Text before the last separator: '' when it is first, null when absent."""
    p = _col(path)
    return F.when(has_separator(p), F.regexp_extract(p, f"^(.*){_SEP}{_NOT_SEP}*$", 1))


def no_ext(name: Column | str) -> Column:
    """A short name without its last '.' and what follows."""
    return F.regexp_replace(_col(name), r"\.[^.]*$", "")


def to_first_dot(name: Column | str) -> Column:
    """A short name up to its first '.' (the whole name when it has none)."""
    return F.substring_index(_col(name), ".", 1)


def last_folder(path: Column | str) -> Column:
    """The path segment just before the short name; null when there is no folder."""
    p = _col(path)
    return F.when(has_separator(p), F.regexp_extract(p, f"({_NOT_SEP}*){_SEP}{_NOT_SEP}*$", 1))


def exchange_prefix(path: Column | str) -> Column:
    """Exchange named by a daily file: short name before the first '_'.

    Only when that '_' sits at position 2 or later; otherwise null (``_misc.csv``,
    ``NYSE.csv``). The result is the raw text; callers normalise it with
    :func:`marketlake.functions.keys.key`.
    """
    s = short_name(path)
    return F.when(F.instr(s, "_") > 1, F.substring_index(s, "_", 1))


def dir_contains_ci(path: Column | str, fragment: str) -> Column:
    """True when the directory (text before the last '\\') contains ``fragment``, ignoring case."""
    p = _col(path)
    d = F.when(F.instr(p, "\\") > 0, F.regexp_extract(p, r"^(.*)\\[^\\]*$", 1))
    return F.coalesce(F.instr(F.lower(d), fragment.lower()) > 0, F.lit(False))
