"""File formats for sources and exports, inferred from the path extension."""

from pyspark.sql import DataFrame

# Text formats preserve microseconds and fail on malformed records instead of producing nulls.
_TEXT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timeZone": "UTC",
    "mode": "FAILFAST",
}

# Options for each format, used for both reads and writes.
FILE_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {**_TEXT_OPTIONS, "ignoreNullFields": "false"},
    "csv": {
        **_TEXT_OPTIONS,
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        # Use an explicit null marker because empty strings are valid values in these tables.
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def infer_format_options(path: str) -> dict[str, str]:
    """Return the ``format`` and options for a path. Unknown extensions default to Parquet."""
    extension = path.rstrip("/").rpartition(".")[2]
    file_format = extension if extension in FILE_OPTIONS else "parquet"
    return {"format": file_format, **FILE_OPTIONS[file_format]}


def has_embedded_schema(path: str) -> bool:
    """Return whether the format embeds its schema. Text formats need the declared schema."""
    return infer_format_options(path)["format"] in ("parquet", "orc")


def save(df: DataFrame, path: str) -> None:
    """Export a DataFrame to a directory, which must not already exist."""
    options = infer_format_options(path)
    df.write.format(options.pop("format")).options(**options).save(path)
