"""Jobs over a folder of tables, and the multi-step reports built from the operators."""
