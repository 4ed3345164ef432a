"""Multi-step jobs that load, build and maintain persisted tables."""
