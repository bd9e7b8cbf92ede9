"""Table and report definitions built from the operators."""
