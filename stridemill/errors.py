"""Exception types that callers may want to handle separately."""


class MissingInputError(FileNotFoundError):
    """A required input is missing, empty or entirely unreadable."""


class InvalidInputError(ValueError):
    """An input exists but is invalid, such as a table with the wrong schema."""


class ConvergenceError(RuntimeError):
    """Model fitting did not converge within the iteration limit."""


class NoModelError(RuntimeError):
    """No model could be trained, loaded or evaluated."""


class StageError(RuntimeError):
    """A workflow stage failed; ``stage`` holds its name."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage
