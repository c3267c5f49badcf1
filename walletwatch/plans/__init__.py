"""Cross-package plans: the shared warehouse joins and the end-to-end pipeline."""
