"""User-level jobs: per-user state, sessions and link sharing."""
