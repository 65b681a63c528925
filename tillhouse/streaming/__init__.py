"""Structured Streaming jobs that update stored tables as files arrive. Each resumes from its checkpoint on restart."""
