"""Exceptions that jobs raise instead of returning an unreliable result."""


class NotConvergedError(RuntimeError):
    """An iterative algorithm reached its iteration limit without converging."""


class SchemaMismatchError(ValueError):
    """A table is missing columns of the paper schema or has mismatched column types."""


class DanglingEdgeError(ValueError):
    """An edge references a vertex that is not in the graph."""


class VertexIdCollisionError(ValueError):
    """Multiple papers are registered under the same vertex id."""
