FROM @timed_sessions WHERE split != 'unused'
