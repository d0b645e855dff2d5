"""Exceptions that callers can handle."""


class MissingInputError(ValueError):
    """A job's input table is absent or holds nothing usable."""


class UnknownModelError(MissingInputError):
    """Raised when the model store has no trees for the requested version."""

    def __init__(self, version: str):
        super().__init__(
            f"No trees are stored for model version {version!r}; run the 'train' stage first."
        )
        self.version = version
