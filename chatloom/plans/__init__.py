"""Store-wide jobs: loading, validation, deletion, replay and export."""
