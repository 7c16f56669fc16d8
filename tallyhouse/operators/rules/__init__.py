"""Post-write rules that flag, block, promote or log, but never roll back the write."""
