"""SQL quoting helpers for statements that have no DataFrame API equivalent."""


def quote_name(*parts: str) -> str:
    """Quote an optionally qualified Spark SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_sql_string(text: str) -> str:
    """Quote a Spark SQL string literal, escaping ``$`` to prevent ``${...}`` substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
