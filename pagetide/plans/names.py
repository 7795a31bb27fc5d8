"""Generate temporary column names that do not collide with existing columns."""

from pyspark.sql import DataFrame


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Prefix ``base_name`` with underscores until it is unused in ``dfs``, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name
