WITH messages AS (FROM rsvp_log)
${parsed_messages}
