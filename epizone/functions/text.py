"""Name normalisation for matching publisher spellings to stored locations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _make_folder():
    # Nested so that it is shipped to Python workers by value, needing only the stdlib.
    def fold_names(names):
        import unicodedata

        def fold(name):
            if not isinstance(name, str):
                return None
            return unicodedata.normalize("NFC", name.strip()).lower()

        return names.map(fold)

    return F.pandas_udf(fold_names, T.StringType())


_FOLD = _make_folder()


def folded_name(c: str | Column) -> Column:
    """Trim surrounding white space, apply Unicode NFC and lower-case (Arrow-batched).

    Spark SQL has no Unicode normalisation function, so this small helper runs on
    distinct names only, never on every report line.
    """
    return _FOLD(c)
