"""Schema-agnostic DataFrame operators, parameterized by key, time, label and feature columns."""
