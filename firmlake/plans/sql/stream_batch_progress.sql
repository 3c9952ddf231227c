-- Batch progress after streaming the whole response log.
{{batch_progress}}
