"""Array kernels that operator tasks apply to one bounded chunk of rows at a time."""
