"""The four serving tables and the five lookup queries they support."""
