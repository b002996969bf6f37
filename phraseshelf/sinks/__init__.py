"""Output writers. None deletes existing data, and all are safe to rerun after an interruption."""
