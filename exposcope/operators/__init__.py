"""DataFrame-to-DataFrame operators over findings, sessions, techniques and targets."""
