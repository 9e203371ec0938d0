SELECT *, count(*) OVER (PARTITION BY roomcode) AS export_count
FROM chat_rooms
WHERE roomcode IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY roomcode
    ORDER BY exported_at DESC, userid DESC, roomstatus DESC, closedby DESC, chatendtime DESC,
             useros DESC, chatchannel DESC, csattriggeredat DESC, csatsubmittedat DESC,
             csatscore DESC, main_menu DESC, recipeflow DESC, firstagentfirstresponsetime DESC,
             totalagentresponsetime DESC, averageagentresponsetime DESC, recipeid DESC,
             recipename DESC, closingcomment DESC, clientid DESC
) = 1
