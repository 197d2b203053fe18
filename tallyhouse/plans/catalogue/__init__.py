"""The movie and series catalogue: normalization of the flat export, and reports on the model."""
