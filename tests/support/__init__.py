"""Test helpers: synthetic inputs, naive single-machine reference implementations and assertions."""
