-- A pattern for outer Unicode white space.
'^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$'
