"""File streams that keep tables current as files land."""
