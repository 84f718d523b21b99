"""Domain-independent DataFrame operators. None requires a whole group to fit in a single task."""
