"""Tables maintained incrementally from new and corrected trip files.

Every update is idempotent, and an interrupted update can be completed by rerunning it.
"""
