"""Column expressions shared by the operators (all JVM-side built-ins)."""

from replisync.functions.columns import quote, strip_ws
from replisync.functions.naming import dataset_name, definition_file

__all__ = ["quote", "strip_ws", "dataset_name", "definition_file"]
