"""Multi-step warehouse jobs and the named query runners built on them."""
