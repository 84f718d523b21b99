"""Multi-stage pipelines: the warehouse load and the full refresh of all layers."""
